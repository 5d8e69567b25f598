"""Token files round trip, their frames and the counts drawn from encoded lengths."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from hackney.llm import token_counts, token_output
from hackney.llm.encoding import TextEncoder
from hackney.llm.framed import FrameReader, FrameWriter
from hackney.session import run_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_output.default_tokenizer())


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_the_whole_text(tokenizer):
    encoder = TextEncoder(token_output.default_tokenizer())
    source = random.Random(3)
    alphabet = [*" \t\n\r\x0b\x1c\x85\xa0 　ab'sé1²½,.;_-?!)\"🙂е́", "<|endoftext|>", "don't", "we'll,"]
    for _ in range(5000):
        text = "".join(source.choice(alphabet) for _ in range(source.randrange(30)))
        got = [int.from_bytes(encoder.encode(text)[i: i + 2], "little") for i in range(0, len(encoder.encode(text)), 2)]
        assert got == whole(tokenizer, text), repr(text)


def test_documents_come_back_in_order(spark, documents, document_rows, tokenizer):
    index = token_output.write_token_files(
        documents, run_dir(spark, "tokens"), token_output.default_tokenizer(), ids_per_frame=500
    )
    rows = sorted(token_output.read_token_ids(index).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(len(x.token_ids) for x in rows[:i]) for i in range(len(rows))]
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    expected = Counter((d, tuple([*whole(tokenizer, text), 0])) for d, text, *_ in document_rows)
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in rows) == expected
    one = token_output.read_token_ids(index.where("doc_id = 7")).collect()
    assert len(one) == 1 and one[0].token_ids == [*whole(tokenizer, document_rows[6][1]), 0]


def test_no_documents(spark, no_documents):
    index = token_output.write_token_files(
        no_documents, run_dir(spark, "tokens"), token_output.default_tokenizer()
    )
    assert token_output.token_digests(index).count() == 0
    histogram = token_counts.length_histogram(no_documents, token_output.default_tokenizer())
    assert token_counts.context_table(histogram).count() == 0


def test_damaged_frames_are_noticed(tmp_path):
    path = tmp_path / "frames.zst"
    writer = FrameWriter(str(path))
    contents = [b"first" * 100, b"", bytes(range(256)) * 9]
    assert [writer.write_frame(c) for c in contents] == [0, 1, 2]
    writer.close()
    reader = FrameReader(str(path))
    assert [reader.read_frame(i) for i in (2, 0, 1)] == [contents[2], contents[0], contents[1]]
    # Deliberately corrupted: one byte of the first frame's content.
    damaged = bytearray(path.read_bytes())
    damaged[12] ^= 1
    path.write_bytes(damaged)
    with pytest.raises(Exception):
        FrameReader(str(path)).read_frame(0)


def test_counts_for_every_limit(documents, document_rows, tokenizer):
    lengths = [len(whole(tokenizer, text)) for _, text, *_ in document_rows]
    histogram = token_counts.length_histogram(documents, token_output.default_tokenizer()).cache()
    rows = token_counts.context_table(histogram).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r.n_tokens
        assert r.documents == lengths.count(limit)
        assert r.documents_longer == sum(n > limit for n in lengths)
        assert r.share_fitting == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
        assert r.tokens_fitting == sum(n for n in lengths if n <= limit)
        assert r.tokens_truncated_total == sum(min(n, limit) for n in lengths)
    assert token_counts.truncated_total(histogram, 33).first().tokens == sum(min(n, 33) for n in lengths)
