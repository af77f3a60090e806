"""Corpus operators on small made-up rows, against brute-force versions in plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlake.llm.byte_bpe import RankQueue, decode_ids, encode_texts, merge_word, read_ranks
from marketlake.llm.exact_dedup import build_directory, exact_duplicates
from marketlake.llm.near_dedup import near_duplicates
from marketlake.llm.packing import SPLIT_PATTERN, OpenBins, pack, token_pieces, tokenizer_file
from marketlake.llm.passage_dedup import repeated_paragraphs
from marketlake.llm.suffix_dedup import remove_repeated_passages

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdeéo", k=random.randint(2, 7))) for _ in range(400)]


def prose(words):
    return " ".join(random.choices(VOCABULARY, k=words))


def edited(text, edits):
    words = text.split()
    for _ in range(edits):
        words[random.randrange(len(words))] = "changed"
    return "\n".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: NULL, blanks, short ones, copies, near copies and a shared passage."""
    base, passage = prose(200), prose(60)
    rows = [None, "", " \t", "One two", "one  TWO", "ONE two\n", base, base.upper(), base + " ", base]
    rows += [edited(base, n) for n in (1, 2, 3, 5, 8, 12, 2, 2)]
    rows += [prose(30) + " " + passage + " " + prose(30) for _ in range(3)]
    rows += [prose(n) for n in (3, 5, 40, 3000)] + ["ab" * 400, "a" * 700]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # extra columns clash with the names that the operators use
    rows = [(i, t, "x", i % 2, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, id int, item string").repartition(4)


@pytest.mark.parametrize("bucket_bytes", [300, 1 << 26])
def test_exact_duplicates(docs, texts, bucket_bytes):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_duplicates(docs, bucket_bytes=bucket_bytes).collect()} == expected


def test_directory_splits_overfull_buckets():
    assert build_directory({0: 5, 1: 5, 2: 1, 3: 1, 7: 3}, 3, 100) == [0] * 8
    split = build_directory({0: 5, 1: 5, 2: 1, 3: 1, 7: 3}, 3, 6)
    assert split[0] != split[1] and split[2] == split[3] and len(set(split[4:])) == 1


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    expected = {i: (len(sets[i]), find(i), find(i) == i) for i in sets}
    assert {r[0]: tuple(r)[1:] for r in near_duplicates(docs).collect()} == expected


@pytest.mark.parametrize("length,crowd", [(50, 20_000), (50, 1), (200, 20_000)])
def test_repeated_passages(docs, texts, length, crowd):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[p:p + length] for t in raw.values() for p in range(len(t) - length + 1))
    expected = {}
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p:p + length] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        expected[i] = (len(text), int(gone.sum()), spans, kept)
    got = remove_repeated_passages(docs, length=length, crowd=crowd).collect()
    assert {r[0]: (*tuple(r)[1:4], bytes(r[4])) for r in got} == expected


def test_repeated_paragraphs(docs, texts):
    found = {r.doc_id for r in repeated_paragraphs(docs).collect()}
    # text 7 is in capitals: only A-Z are folded, so its accented words differ
    assert set(range(18, 21)) <= found and set(range(6, 16)) - {7} <= found
    assert not found & {0, 1, 2, 3, 4, 5, 21, 22, 23, 24}


def test_short_texts_and_lines_are_paragraphs(spark):
    rows, pairs = [], []
    for size in (5, 12, 19, 20, 22, 25, 30, 40, 48):
        for _ in range(4):
            shared = prose(size)
            for around in (lambda: shared, lambda: f"{prose(80)}\n{shared}\n{prose(80)}"):
                pairs.append((len(rows), size, shared))
                rows += [(len(rows), around()), (len(rows) + 1, around())]
    spans = defaultdict(list)
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        spans[r.doc_id].append(rows[r.doc_id][1].encode()[r.begin: r.end].decode().strip())
    assert all(shared in spans[i] and shared in spans[i + 1] for i, _, shared in pairs)
    assert len(found) == len({(r.doc_id, r.begin, r.end) for r in found})


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = token_pieces(docs, path, capacity=128).cache()
    got = defaultdict(bytes)
    for r in sorted(pieces.collect()):
        assert len(got[r.doc_id]) == 4 * r.start and len(r.ids) == 4 * r.length
        assert r.piece == 0 or r.length == 128
        got[r.doc_id] += r.ids
    for i, text in texts.items():
        assert np.frombuffer(got[i], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]
    placed = pack(pieces.drop("ids"), capacity=128).collect()
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    # pieces are not split to fill gaps, so the total alone gives no bound; but no two sequences would fit into one
    least, second = sorted(sum(n for _, n in parts) for parts in sequences.values())[:2]
    assert least + second > 128


def test_packing_special_tokens_and_long_blanks(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    texts = ["a <|endoftext|> b", "<|endoftext", " " * 200_000, "é" + "\n " * 9_000 + "<|endoftext|>", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = defaultdict(bytes)
    for r in sorted(token_pieces(rows, path).collect()):
        got[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        want = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(got[i], "<u4").tolist() == want
    clashing = spark.createDataFrame([(1, 5, 2), (2, 6, 3)], "deal int, length long, offset int")
    assert sorted(r.offset for r in pack(clashing).collect()) == [0, 6]


def test_fullest_bin_closes_first():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (9, 5, 6)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(1) == (2, 6)  # bin 0 had the least space and is closed


def test_decoding_keeps_missing_and_empty_lists(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64, None, 65]), (4, [66])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.decoded for r in decode_ids(rows, path).collect()}
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    assert found == {1: None, 2: b"", 3: tokens[64] + tokens[65], 4: tokens[66]}


def test_bpe_matches_library_and_decodes(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in decode_ids(encode_texts(docs, path), path).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    queue = RankQueue(len(ranks))
    for alphabet, size in ((b"a", 999), (b"theraion", 3000), (bytes(range(256)), 500)):
        word = bytes(random.choices(alphabet, k=size))
        assert b"".join(sorted(ranks, key=ranks.get)[i] for i in merge_word(word, ranks, queue)) == word
        assert merge_word(word, ranks, queue) == library._encode_single_piece(word)


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages, repeated_paragraphs])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
