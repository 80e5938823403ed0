"""Pieces of DuckDB SQL restating what the jobs compute.

The SQL constants beside each job state its result independently of Spark,
over views named after the stored tables; the tests run them in DuckDB and
compare. These helpers spell the shared pieces: text cleaning, lenient casts
and the sentiment rule. DuckDB's regex engine (RE2) takes the same Unicode
classes as the Spark jobs.
"""

# Unicode whitespace: U+0009-000D, U+001C-0020, U+0085 and separators.
WS = r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\p{Z}"
_SPACE = r"[ \t\n\x0B\f\r]"


def normalize(x: str) -> str:
    strip = rf"regexp_replace({x}, '\A[{WS}]+|[{WS}]+\z', '', 'g')"
    drop = rf"regexp_replace(lower({strip}), '[^\p{{L}}\p{{N}}_{WS}]', '', 'g')"
    return rf"regexp_replace({drop}, '[{WS}]+', ' ', 'g')"


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def lenient_float(x: str) -> str:
    t = trimmed(x)
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
            rf"OR regexp_full_match(lower({t}), '[+-]?(inf|infinity)|nan') THEN TRY_CAST({t} AS FLOAT) END)")


def lenient_int(x: str) -> str:
    t = trimmed(x)
    whole = rf"regexp_extract({t}, '^[+-]?(\d*)', 1)"
    sign = rf"regexp_extract({t}, '^([+-]?)', 1)"
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)') THEN "
            rf"TRY_CAST(CASE WHEN {whole} = '' THEN '0' ELSE {sign} || {whole} END AS INTEGER) END)")


def timestamp(x: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
            rf"THEN TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S') END)")


def sentiment(x: str) -> str:
    return f"(CASE WHEN {x} >= 3.5 THEN 1 WHEN {x} <= 2.5 THEN -1 ELSE 0 END)"


FLOATS = ["review_stars", "business_stars", "latitude", "longitude"]
INTS = ["useful", "funny", "cool", "review_count", "is_open"]
INTERCHANGE = ["review_id", "business_id", "review_stars", "useful", "funny", "cool", "text", "date",
               "name", "city", "state", "latitude", "longitude", "business_stars", "review_count",
               "is_open"]


def cast_column(c: str, date_too: bool = False) -> str:
    if c in FLOATS:
        return f"{lenient_float(c)} AS {c}"
    if c in INTS:
        return f"{lenient_int(c)} AS {c}"
    if c == "date" and date_too:
        return f"{timestamp(c)} AS {c}"
    return c


def typed_interchange(date_too: bool = True) -> str:
    """SELECT list typing the interchange rows."""
    return ", ".join(cast_column(c, date_too) for c in INTERCHANGE)


TYPED_ENRICHED = f"(SELECT {typed_interchange()} FROM enriched_rows)"

PREPARED_WITH_IDS = f"""(
SELECT r.review_id, r.business_id, r.stars AS review_stars, r.useful, r.funny, r.cool,
       {normalize('r.text')} AS text, r.date, b.name, b.city, b.state, b.latitude, b.longitude,
       b.stars AS business_stars, b.review_count, b.is_open
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE r.date >= TIMESTAMP '2020-01-01 00:00:00' AND b.is_open = 1
  AND {normalize('r.text')} IS DISTINCT FROM ''
)"""


# ---------------------------------------------------------------------------
# The text model in SQL: tokens, stop words, MurmurHash3 buckets, TF-IDF and
# naive Bayes, as common table expressions over the interchange rows.

# Spark's default English stop words, as StopWordsRemover loads them, in their order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "these",
    "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while",
    "of", "at", "by", "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each",
    "few", "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's",
    "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's", "ought",
    "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
]

NUM_FEATURES = 1 << 20
_M32 = 4294967296
_SPACE_CLASS = r"[ \t\n\x0B\f\r]"


def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def tokens(text: str) -> str:
    """Lower-cased pieces split at single whitespace characters, trailing empties dropped."""
    low = f"lower({text})"
    return (rf"(CASE WHEN regexp_full_match({low}, '{_SPACE_CLASS}*') THEN []::VARCHAR[] "
            rf"ELSE regexp_split_to_array(regexp_replace({low}, '{_SPACE_CLASS}+$', ''), '{_SPACE_CLASS}') END)")


def without_stop_words(token_list: str) -> str:
    return f"list_filter({token_list}, lambda w: lower(w) NOT IN ({_sql_list(ENGLISH_STOP_WORDS)}))"


def _mul(x: str, c: int) -> str:
    return f"((({x}) * {c}::UBIGINT) % {_M32}::UBIGINT)"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) % {_M32}::UBIGINT)"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, 0xCC9E2D51), 15), 0x1B873593)


def _byte(hx: str, pos: str) -> str:
    return f"('0x' || substr({hx}, {pos}, 2))::UBIGINT"


def _block(hx: str, i: str) -> str:
    return " | ".join(f"({_byte(hx, f'8 * ({i}) + {2 * j + 1}')} << {8 * j})" for j in range(4))


def _tail(hx: str, n: str) -> str:
    base = f"8 * ({n} // 4)"
    return " | ".join(f"(CASE WHEN {n} % 4 > {j} THEN {_byte(hx, f'{base} + {2 * j + 1}')} << {8 * j} "
                      f"ELSE 0::UBIGINT END)" for j in range(3))


def _fmix(h: str) -> str:
    h = f"xor({h}, ({h}) >> 16)"
    h = _mul(h, 0x85EBCA6B)
    h = f"xor({h}, ({h}) >> 13)"
    h = _mul(h, 0xC2B2AE35)
    return f"xor({h}, ({h}) >> 16)"


def model_ctes(min_doc_freq: int = 0, seed: int = 42, train_bound: str = "cccccccd",
               score_rows: str = None, source: str = TYPED_ENRICHED) -> str:
    """WITH RECURSIVE ... common table expressions of the text model.

    Names: model_rows, words (one row per kept word), hashed (word -> bucket
    by MurmurHash3 x86 32-bit, seed 42, non-negative modulo 2^20), tf, idf,
    w (review_id, bucket, tf, x), labels, params (per class) and pred (test
    rows with their predicted sentiment). With `score_rows` (a relation of
    review_id and text), `scored` holds the predicted sentiment of each of
    its rows, repeats included, by the same fitted model. `source` is the
    typed relation the model rows come from (review_id, text, review_stars);
    each of its rows is a document of its own, repeats included.
    """
    score_words = ""
    scored = ""
    if score_rows is not None:
        score_words = f"""
new_rows AS (SELECT row_number() OVER () AS rid, review_id, text FROM {score_rows} WHERE text IS NOT NULL),
new_words AS (SELECT rid, unnest({without_stop_words(tokens('text'))}) AS word FROM new_rows),"""
        scored = f""",
new_tf AS (SELECT rid, bucket, count(*)::DOUBLE AS tf FROM new_words JOIN hashed USING (word) GROUP BY ALL),
new_x AS (
  SELECT rid, bucket, tf * coalesce(idf.idf, CASE WHEN {min_doc_freq} > 0 THEN 0.0 ELSE ln(big_n + 1.0) END) AS x
  FROM new_tf LEFT JOIN idf USING (bucket), n_rows),
new_scores AS (
  SELECT r.rid, r.review_id, p.label, p.sentiment AS predicted,
         p.log_prior + coalesce(sum(x.x * (ln(coalesce(s.s, 0.0) + 1.0) - ln(p.weight_total + {NUM_FEATURES}))), 0.0)
           AS score
  FROM new_rows r CROSS JOIN params p
  LEFT JOIN new_x x ON x.rid = r.rid
  LEFT JOIN sums s ON s.label = p.label AND s.bucket = x.bucket
  GROUP BY r.rid, r.review_id, p.label, p.sentiment, p.log_prior),
scored AS (
  SELECT review_id, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, label) AS rn FROM new_scores)
  WHERE rn = 1)"""
    all_words = "SELECT word FROM words" + (" UNION SELECT word FROM new_words" if score_rows else "")
    step = f"({_mul(f'({_rotl(f'xor(h, {_mix_k(_block("hx", "i"))})', 13)}) * 5 + 3864292196', 1)})"
    last = f"xor(xor(h, CASE WHEN n % 4 > 0 THEN {_mix_k(_tail('hx', 'n'))} ELSE 0::UBIGINT END), n::UBIGINT)"
    final = _fmix(last)
    signed = f"(CASE WHEN {final} >= 2147483648 THEN {final}::BIGINT - {_M32} ELSE {final}::BIGINT END)"
    return f"""WITH RECURSIVE
model_rows AS (
  SELECT row_number() OVER () AS rid, review_id, text, {sentiment('review_stars')} AS sentiment,
         substr(md5('{seed}:' || review_id), 1, 8) < '{train_bound}' AS in_train
  FROM {source} WHERE text IS NOT NULL),
words AS (SELECT rid, review_id, unnest({without_stop_words(tokens('text'))}) AS word FROM model_rows),{score_words}
distinct_words AS (SELECT DISTINCT word, hex(encode(word)) AS hx, octet_length(encode(word)) AS n
                   FROM ({all_words})),
mm(word, hx, n, i, h) AS (
  SELECT word, hx, n, 0, {seed}::UBIGINT FROM distinct_words
  UNION ALL
  SELECT word, hx, n, i + 1, {step} FROM mm WHERE i < n // 4),
hashed AS (
  SELECT word, CAST((({signed} % {NUM_FEATURES}) + {NUM_FEATURES}) % {NUM_FEATURES} AS INTEGER) AS bucket
  FROM mm WHERE i = n // 4),
tf AS (SELECT rid, review_id, bucket, count(*)::DOUBLE AS tf FROM words JOIN hashed USING (word) GROUP BY ALL),
n_rows AS (SELECT count(*) AS big_n FROM model_rows),
idf AS (
  SELECT bucket, CASE WHEN count(*) >= {min_doc_freq} THEN ln((max(big_n) + 1.0) / (count(*) + 1.0)) ELSE 0.0 END AS idf
  FROM tf, n_rows GROUP BY bucket),
w AS (SELECT rid, review_id, bucket, tf, tf * idf AS x FROM tf JOIN idf USING (bucket)),
class_rows AS (SELECT sentiment, count(*) AS c FROM model_rows GROUP BY sentiment),
labels AS (SELECT sentiment, row_number() OVER (ORDER BY c DESC, CAST(sentiment AS VARCHAR)) - 1 AS label
           FROM class_rows),
train AS (SELECT rid, label FROM model_rows JOIN labels USING (sentiment) WHERE in_train),
sums AS (SELECT label, bucket, sum(x) AS s FROM w JOIN train USING (rid) GROUP BY ALL),
params AS (
  SELECT l.label, l.sentiment,
         (SELECT count(*) FROM train t WHERE t.label = l.label) AS n_c,
         ln(((SELECT count(*) FROM train t WHERE t.label = l.label) + 1.0)
            / ((SELECT count(*) FROM train) + (SELECT count(*) FROM labels))) AS log_prior,
         coalesce((SELECT sum(s) FROM sums s WHERE s.label = l.label), 0.0) AS weight_total
  FROM labels l),
test AS (SELECT rid, review_id, sentiment FROM model_rows WHERE NOT in_train),
scores AS (
  SELECT t.rid, t.review_id, t.sentiment, p.label, p.sentiment AS predicted,
         p.log_prior + coalesce(sum(w.x * (ln(coalesce(s.s, 0.0) + 1.0) - ln(p.weight_total + {NUM_FEATURES}))), 0.0)
           AS score
  FROM test t CROSS JOIN params p
  LEFT JOIN w ON w.rid = t.rid
  LEFT JOIN sums s ON s.label = p.label AND s.bucket = w.bucket
  GROUP BY t.rid, t.review_id, t.sentiment, p.label, p.sentiment, p.log_prior),
pred AS (
  SELECT review_id, sentiment, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, label) AS rn FROM scores)
  WHERE rn = 1){scored}
"""
