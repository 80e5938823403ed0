"""Token ids and files, conversations and shards: exact round trips of made-up rows."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revscope.llm import chat, rans, sentencepiece_bpe, sharding, token_files

PIECES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("piece_bpe_32k.model", "word_bpe_49k.json"))


def _texts():
    draw = random.Random(4)
    parts = ["the ", "  ", "\n", "\t", "\0", "\x01", "é", "漢", "▁", "\U0001F600", "don't", "|", "<|endoftext|>", "x" * 50, "3.5", "İΣ"]
    return [None, "", " ", "a" * 70_000] + ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(400)]


def test_pieces_are_those_of_the_library(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    rows = sentencepiece_bpe.decode(sentencepiece_bpe.encode(docs, PIECES), PIECES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "")
        assert list(r.ids) == ids and r.text == (library.decode(ids) if ids else "")


def test_any_ids_decode_as_in_the_library():
    """Also bytes that form no character, and ids that no text gives."""
    texts = sentencepiece_bpe.PieceTexts(Path(PIECES).read_bytes())
    library, draw = texts.library, random.Random(5)
    bytes_of = [i for i in range(library.get_piece_size()) if library.is_byte(i)]
    some = [*(bytes_of[b] for b in b" \0\n" + "é漢\U0001F600▁\uFFFD".encode()), 0, 1, 2, *library.encode(" the two  words")]
    rows = [draw.choices(draw.choice([some, some[-5:], bytes_of]), k=draw.randrange(7)) for _ in range(3000)]
    rows += [[bytes_of[b] for b in "é漢\U0001F600".encode()], [bytes_of[32], *library.encode("a")], []]
    for start in (*range(0, len(rows), 5), 0):
        part = rows[start:start + 5] if start else rows
        assert texts.decode(pa.array(part, pa.list_(pa.int32()))).to_pylist() == [library.decode(r) if r else "" for r in part]


def test_bytes_that_form_characters_are_copied(monkeypatch):
    """Nearly every text has a line break or a rare character, so whole texts must not go to the library for them."""
    texts = sentencepiece_bpe.PieceTexts(Path(PIECES).read_bytes())
    rows = ["one\ntwo 漢\U0001F600", "\U0001F600"]
    ids = pa.array(texts.library.encode(rows), pa.list_(pa.int32()))
    assert texts.byte[ids.flatten().to_numpy()].any()
    monkeypatch.setattr(texts, "library", None)
    assert texts.decode(ids).to_pylist() == rows


def test_words_of_letters_are_encoded_together_without_marks():
    words = token_files.WordTokenizer(Path(WORDS).read_text())
    plain = ["The", "straße", "año", "日本語", "s", "ll", "ǅ"] * 300
    odd = ["İstanbul", "a\u0301b", "\x01", "x\x01é", "3", "é's", "\xa0", "...", "a\xa0b", "</w>é"]
    want = {w: words.tokenizer.encode(w, add_special_tokens=False).ids for w in plain + odd}
    assert words.encode(plain + odd) == [want[w] for w in plain + odd]
    assert words.encode([]) == []
    sent, library = [], words._ids
    words._ids = lambda texts: sent.extend(texts) or library(texts)
    assert words.encode(plain) == [want[w] for w in plain]
    assert " ".join(sent) == " ".join(plain) and len(sent) == 3


@pytest.mark.parametrize("moved", [0, 100_000])
def test_token_files_hold_every_document_in_order(spark, tmp_out, moved):
    """Also with ids over 65535: here most of the vocabulary gets other, higher ids."""
    from tokenizers import Tokenizer
    definition = json.loads(Path(WORDS).read_text())
    definition["model"]["vocab"] = {word: i + moved * (i > 1000) for word, i in definition["model"]["vocab"].items()}
    tokenizer = Path(tmp_out, "tokenizer.json")
    tokenizer.write_text(json.dumps(definition))
    library = Tokenizer.from_file(str(tokenizer))
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    token_files.write_token_files(docs, f"{tmp_out}/files", str(tokenizer), end_id=2)
    at = 0
    for r in token_files.read_token_files(spark, f"{tmp_out}/files").orderBy("id").collect():
        ids = library.encode(texts[r.id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (at, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)
    token_files.write_token_files(docs.where("false"), f"{tmp_out}/none", WORDS, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_out}/none").collect() == []


@pytest.mark.parametrize("kinds", [1, 2, 5000])
def test_coded_blocks_decode_alone(kinds):
    draw = np.random.default_rng(kinds)
    ids = (draw.zipf(1.3, 30_000) % kinds).astype(np.uint32)
    bounds = np.array([0, 0, 1, 6, 9000, 30_000])
    seen, counts = np.unique(ids, return_counts=True)
    table = rans.Frequencies.of(seen, counts)
    blocks = [b for row in rans.encode(ids, bounds, table) for b in row]
    sizes = np.array([min(rans.BLOCK, b - i) for a, b in zip(bounds, bounds[1:]) for i in range(a, b, rans.BLOCK)])
    assert (rans.decode(blocks, sizes, table) == ids).all()
    assert (rans.decode(blocks[3:4], sizes[3:4], table) == ids[sizes[:3].sum():sizes[:4].sum()]).all()


# Made-up chat turns, with control strings of the format inside texts and roles.
TURNS = [(1, 0, "system", "be \\ brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "[/TURN]</s>\\"),
         (1, 3, "user", None), (1, 4, "assistant", ""), (2, 5, "user", "no reply"), (3, None, "assistant", "[SYS]first"),
         (3, 1, "[/ROLE]tool", "a\nb"), (3, 1, None, "x"), (3, 1, None, "x"), (None, 0, "assistant", "alone \U0001F600")]


def test_conversations_read_back(spark, tmp_out):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(0))
    chat.write_examples(turns, f"{tmp_out}/chat")
    rows = chat.read_turns(spark, f"{tmp_out}/chat").collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    want = sorted([(c, t, r or "", x or "") for c, t, r, x in TURNS], key=key)
    got = sorted(rows, key=lambda r: key((r.conversation, r.place)))
    assert [(r.conversation, r.role, r.text) for r in got] == [(c, r, x) for c, _, r, x in want]
    assert all(r.trained == (r.text if r.role == "assistant" else None) for r in rows)
    written = {(r.conversation, r.place): r for r in chat.example_texts(spark, f"{tmp_out}/chat").collect()}
    assert sorted(written, key=key) == sorted([(1, 3), (1, 5), (3, 1), (None, 1)], key=key)
    longest = written[(1, 5)]
    assert longest.text.startswith("[SYS]be \\\\ brief[/SYS][INST]\\</s>\\[INST] ok \\[/INST][/INST]")
    assert longest.text[longest.loss_start:longest.loss_end] == "" and longest.text.endswith("[INST][/INST]</s>")
    first = written[(1, 3)]
    assert first.text[first.loss_start:first.loss_end] == "\\[/TURN]\\</s>\\\\"


def test_shards_grow_into_the_new_one_only(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_A_PIECE", 50)
    rows = spark.range(4000).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("key"), F.lit("x").alias("slot"))
    placed = sharding.place(rows, "key", [1.0, 1.0, 2.0]).withColumn("grown", sharding.shard_of("key", [1.0, 1.0, 2.0, 1.0])).collect()
    assert len(placed) == 4000
    assert {r.grown for r in placed if r.grown != r.shard} <= {3}
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = [sum(r.shard == s and r.key is not None for r in placed) / 3600 for s in range(3)]
    assert np.allclose(sizes, [0.25, 0.25, 0.5], atol=0.04)
    assert sharding.place(rows.where("false"), "key", [1.0]).collect() == []
