"""Made-up input that operators on corpora are easily wrong about."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revscope.llm import chat, decontaminate, language, ngram_join, quality, sentencepiece_bpe, sharding, token_files, toxicity, vector_search
from revscope.llm.text_bytes import find_words, folding, text_slices, word_hashes
from revscope.llm.word_memo import WordMemo

SPACE = folding(b" ")


def mirrored():
    """Two words of 1,024 letters, a well-known pair for string hashes: where one has an a, the other has a b."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    return word, word.translate(str.maketrans("ab", "ba"))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_mirrored_words_are_different_texts(spark):
    docs = spark.createDataFrame(list(enumerate(mirrored())), "doc_id long, text string")
    assert sorted(r.component_id for r in ngram_join.similar_groups(docs).collect()) == [0, 1]


def test_mirrored_words_keep_their_own_ids(spark, tmp_out):
    import sentencepiece
    from tokenizers import Tokenizer
    docs = spark.createDataFrame(list(enumerate(mirrored())), "doc_id long, text string").coalesce(1)
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    encoded = sentencepiece_bpe.encode(docs, tokenizer("piece_bpe_32k.model"))
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == [library.encode(w) for w in mirrored()]
    token_files.write_token_files(docs, f"{tmp_out}/files", tokenizer("word_bpe_49k.json"), end_id=2)
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = [np.array(plain.encode(w, add_special_tokens=False).ids + [2], "<u4").tobytes() for w in mirrored()]
    assert [bytes(r.ids) for r in token_files.read_token_files(spark, f"{tmp_out}/files").orderBy("id").collect()] == want


def test_words_under_one_hash_are_told_apart():
    memo = WordMemo(lambda words: [[ord(letter) for letter in w] for w in words])
    for text in ("ab cd", "xyz ab", "cd", "xyz q"):
        part = next(text_slices(pa.array([text])))
        words = find_words(part, SPACE[part.data])
        for one in range(len(words.starts)):
            single = type(words)(words.starts[one:one + 1], words.ends[one:one + 1], np.array([0, 1]))
            ids, bounds = memo(part.data, single, np.array([7], np.uint64))
            assert ("".join(map(chr, ids)), bounds.tolist()) == (text.split()[one], [0, len(ids)])


def test_word_hashes_do_not_depend_on_the_place():
    part = next(text_slices(pa.array(["one two", "two  one x", "xy x"])))
    hashes = word_hashes(SPACE[part.data], find_words(part, SPACE[part.data]))
    one, two, again, first, x, xy, last = hashes.tolist()
    assert (one, two, x) == (first, again, last) and len({one, two, x, xy}) == 4


def test_a_language_depends_on_its_own_text_only(spark):
    words = {"en": "the and with house", "fr": "le des avec maison", "de": "der und mit haus"}
    labelled = spark.createDataFrame([(" ".join([w] * 5), lang) for lang, text in words.items() for w in text.split()], "text string, label string")
    model = language.fit(labelled)
    texts = [w for text in words.values() for w in text.split()] + ["thend", "mi"]

    def found(rows):
        docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
        return [(r.lang_pred, r.score) for r in language.identify(docs, model).orderBy("doc_id").collect()]

    beside = found(texts)
    assert beside[::-1] == found(texts[::-1])
    assert beside == [found([t])[0] for t in texts[:2]] + beside[2:]


def test_chain_probabilities_match_all_label_paths():
    from itertools import product
    draw, model = np.random.default_rng(3), language.LanguageModel(["a", "b", "c"])
    model.moves = draw.normal(size=(3, 3)).astype(np.float32)
    evidence = draw.normal(size=(5, 3)).astype(np.float32)
    found, moved = model.marginals(evidence, np.array([0]), np.array([5]))
    total, want, moves = 0, np.zeros((5, 3)), np.zeros((3, 3))
    for path in product(range(3), repeat=5):
        weight = np.exp(sum(evidence[i, k] for i, k in enumerate(path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for i, k in enumerate(path):
            want[i, k] += weight
        for a, b in zip(path, path[1:]):
            moves[a, b] += weight
    assert np.allclose(found, want / total, atol=1e-5) and np.allclose(moved, moves / total, atol=1e-4)


def test_quality_matches_a_plain_convolution():
    model, draw = quality.QualityModel(), np.random.default_rng(4)
    texts = [draw.integers(1, 255, n).astype(np.uint8) for n in (0, 1, 130, 512, 1500)]
    got = model.score(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    for text, score in zip(texts, got):
        size = max(len(text), 1)
        filled = np.concatenate([text, np.zeros(quality.WIDTH + 1, np.uint8)])
        responses = np.array([sum(model.filters[k, filled[i + k]] for k in range(quality.WIDTH)) for i in range(size)])
        step, odds = quality.CHUNK - quality.CELL, []
        for start in range(0, max(size - quality.CELL, 1), step):
            odds.append(np.maximum(responses[start:start + quality.CHUNK].max(0), 0) @ model.weights + model.base[0])
        assert score == pytest.approx(1 / (1 + np.exp(-np.mean(odds))), abs=1e-4)


def test_long_and_marked_roles(spark, tmp_out):
    roles = ["x" * 20_000, "[/ROLE]" * 3000, "\\", "tool\\[/ROLE]", ""]
    turns = spark.createDataFrame([(1, i, role, f"text {i} [/ROLE]") for i, role in enumerate(roles)], "conv_id int, turn int, role string, text string")
    chat.write_examples(turns, f"{tmp_out}/chat")
    back = chat.read_turns(spark, f"{tmp_out}/chat").orderBy("place").collect()
    assert [(r.role, r.text) for r in back] == [(role, f"text {i} [/ROLE]") for i, role in enumerate(roles)]


def test_shards_carry_any_column(spark):
    rows = spark.range(50).withColumn("tags", F.create_map(F.lit("a"), "id")).withColumn("number", F.lit("clash"))
    placed = sharding.place(rows, "id", [1.0, 2.0]).collect()
    assert {r.tags["a"] for r in placed} == set(range(50))
    for shard in (0, 1):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_scores_that_are_not_exact_are_refused(spark):
    rows = spark.createDataFrame([(0, [1e9]), (1, [1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="exact"):
        vector_search.top_matches(rows, F.lit(True))


def test_texts_longer_than_a_slice(spark):
    """A passage at the very end of a text of 3 MB, and the ids of all of it."""
    long = "word " * 600_000 + "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, long), (2, None), (3, "")], "doc_id long, text string").withColumn("items", F.lit("clash"))
    benchmark = spark.createDataFrame([("q", "One two three four five six seven eight nine ten!")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {1: (600_010, 10, ["q"]), 2: (0, 0, []), 3: (0, 0, [])}
    model = tokenizer("piece_bpe_32k.model")
    back = sentencepiece_bpe.decode(sentencepiece_bpe.encode(docs, model), model)
    assert {r.doc_id: zlib.crc32(r.text.encode()) for r in back.collect()} == {1: zlib.crc32(long.encode()), 2: 0, 3: 0}


def test_empty_tables(spark, tmp_out):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.find_passages(docs, benchmark).collect() == []
    assert sentencepiece_bpe.encode(docs, tokenizer("piece_bpe_32k.model")).collect() == []
    assert toxicity.score(docs, toxicity.fit(docs.selectExpr("text", "1 as label", "1.0 as weight"))).collect() == []
    chat.write_examples(spark.createDataFrame([], "conv_id long, turn int, role string, text string"), f"{tmp_out}/chat")
    assert chat.read_turns(spark, f"{tmp_out}/chat").collect() == []
