"""A small hand-made review set with its expected results.

All names, ids and texts are made up for the tests.
"""

import datetime as dt

from revscope import schemas

BUSINESSES = [
    dict(business_id="b1", name="Taco Hut", city="Reno", stars=4.5, review_count=120, is_open=1,
         attributes={"WiFi": "free"}, hours={"Monday": "9-17"}),
    dict(business_id="b2", name="Taco Hut", city="Tampa", stars=3.0, review_count=40, is_open=1),
    dict(business_id="b3", name='Joe "A|B" Diner', city="Reno", stars=2.0, review_count=300, is_open=1),
    dict(business_id="b4", name="Gone Cafe", city="Reno", stars=5.0, review_count=999, is_open=0),
    dict(business_id="b5", name="Quiet Spot", city="Boise", stars=4.0, review_count=500, is_open=1),
]


def _d(s):
    return dt.datetime.fromisoformat(s)


REVIEWS = [
    dict(review_id="r1", business_id="b1", stars=5.0, text="  Great FOOD!!  ", date=_d("2020-01-01 00:00:00")),
    dict(review_id="r2", business_id="b1", stars=4.0, text="Café Ñandú", date=_d("2021-03-04 10:00:00")),
    dict(review_id="r3", business_id="b2", stars=1.0, text="Don't go", date=_d("2021-03-05 10:00:00")),
    dict(review_id="r4", business_id="b3", stars=None, text="a\n\nb\tc", date=_d("2021-03-06 10:00:00")),
    dict(review_id="r5", business_id="b3", stars=2.0, text="! !", date=_d("2021-03-07 10:00:00")),
    dict(review_id="r6", business_id="b2", stars=4.0, text=None, date=_d("2021-03-08 10:00:00")),
    dict(review_id="r7", business_id="b1", stars=5.0, text="!!!", date=_d("2021-03-09 10:00:00")),
    dict(review_id="r8", business_id="b5", stars=5.0, text="too early", date=_d("2019-12-31 23:59:59")),
    dict(review_id="r9", business_id="b4", stars=5.0, text="closed", date=_d("2021-03-10 10:00:00")),
    dict(review_id="r10", business_id="b9", stars=5.0, text="orphan", date=_d("2021-03-11 10:00:00")),
    dict(review_id="r11", business_id=None, stars=5.0, text="no business", date=_d("2021-03-12 10:00:00")),
    dict(review_id="r12", business_id="b1", stars=3.0, text="late", date=None),
]


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def reviews(spark):
    return frame(spark, REVIEWS, schemas.REVIEWS)


def businesses(spark):
    return frame(spark, BUSINESSES, schemas.BUSINESSES)
