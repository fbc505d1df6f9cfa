"""Token alignment against the tokenizers' own offsets."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

import marketlens.llm.alignment as alignment
from marketlens.llm.alignment import TokenAligner, align_tokens, link_counts, rate_links

ODD = {100: "<|endoftext|> and </s>", 101: "▁ is changed", 102: "a\r\n\r\n  b\t c", 103: "日本語 🙂 \x00 ﬁ", 104: "   ", 105: "it's 12,000 they'LL"}


def plain_alignment(texts):
    """Groups and links of each text, from every pair of its tokens' ends."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on, in order.
    signs, moved = set(ByteLevel.alphabet()), iter(range(256, 512))
    byte_of = {chr(k) if chr(k) in signs else chr(next(moved)): k for k in range(256)}
    out = {}
    for key, text in texts.items():
        out[key] = 0, 0, "", []
        if text:
            a, b = a_model.encode(" " + text, add_special_tokens=False), b_model.encode(text)
            a_bytes = [bytes(byte_of[sign] for sign in token) for token in a.tokens]
            b_bytes = [bytes([int(piece[3:-1], 16)]) if b_model.is_byte(k) else piece.replace("▁", " ").encode() for k, piece in zip(b, b_model.id_to_piece(b))]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a_ids, groups, links, i, j, x, y = a.ids, [], [], 0, 0, 0, 0
                left, right = [], []
                while i < len(a_bytes) or j < len(b_bytes):
                    if x <= y:
                        x, i = x + len(a_bytes[i]), i + 1
                        left.append(a_ids[i - 1])
                    else:
                        y, j = y + len(b_bytes[j]), j + 1
                        right.append(b[j - 1])
                    if x == y:
                        groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                        links.append((left[-1], right[-1]))
                        left, right = [], []
                out[key] = len(a_ids), len(b), ";".join(groups), links
    return out


def test_alignment_equals_that_of_all_token_ends(spark, docs, texts, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    expected = plain_alignment({**texts, **ODD})
    more = spark.createDataFrame([(key, text, "", 0, "") for key, text in ODD.items()], docs.schema)
    aligned = align_tokens(docs.unionAll(more), *paths)
    assert {row.doc_id: (row.n_a, row.n_b, row.groups, [(pair >> 32, pair & 0xFFFFFFFF) for pair in row.pairs]) for row in aligned.collect()} == expected

    counts = Counter(link for *_, links in expected.values() for link in links)
    most = {}
    for (_, b), count in counts.items():
        most[b] = max(count, most.get(b, 0))
    rated = {row.doc_id: (row.n_links, row.n_best, row.count_sum) for row in rate_links(aligned, link_counts(aligned)).collect()}
    assert rated == {key: (len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
                     for key, (*_, links) in expected.items()}

    monkeypatch.setattr(alignment, "BLOCK", 20)  # texts in many blocks
    aligner = TokenAligner(*paths)
    assert all(aligner.align(text)[:3] == expected[key][:3] for key, text in {**texts, **ODD}.items())


def test_no_texts(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    for some in (docs.limit(0), docs.where("text is null")):
        aligned = align_tokens(some, *paths)
        assert [row[1:] for row in rate_links(aligned, link_counts(aligned)).collect()] == [(0, 0, "", 0, 0, 0)] * some.count()
