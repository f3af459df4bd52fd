import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from acervo.llm import packing, token_counts
from acervo.llm.tokens import default_vocabulary, encode

ODD_TEXTS = ["", None, "a  b c", " lead", "trail ", "x \n y", "<|endoftext|> a", "it's　é", "word " * 5000]


def ids_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_token_is_packed_once(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(ODD_TEXTS * 3)], "doc_id long, text string, length int")
    rows = packing.pack(packing.encode_pieces(docs, default_vocabulary())).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for doc_id, text in enumerate(ODD_TEXTS * 3):
        ids, at = np.array([*ids_of(text), 2], "<u4"), 0
        for piece in range(sum(key[0] == doc_id for key in pieces)):
            r = pieces[doc_id, piece]
            assert r.start == at and 0 < r.length <= 1024 and (piece == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert packing.pack(packing.encode_pieces(docs.limit(0), default_vocabulary())).count() == 0


def fewest(items, capacity):
    """Brute force: the fewest sequences for a few pieces."""
    best = [len(items)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for j in {room: j for j, room in enumerate(rooms) if room >= items[i]}.values():
            place(i + 1, rooms[:j] + [rooms[j] - items[i]] + rooms[j + 1 :])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best[0]


def test_search_finds_optimal_packings():
    draw = random.Random(4)
    for _ in range(150):
        items = sorted((draw.randint(1, 20) for _ in range(draw.randint(1, 10))), reverse=True)
        counts = {length: items.count(length) for length in items}
        found = packing.complete_bins(counts, 20)
        assert sum(f.times for f in found) == fewest(items, 20)
        used = {length: sum(f.times * dict(f.lengths).get(length, 0) for f in found) for length in counts}
        assert used == counts and all(sum(n * c for n, c in f.lengths) <= 20 for f in found)


def test_search_tries_every_undominated_filling():
    # 13+4+3, 12+6+2, 10+9+1: the 7 tokens beside 13 must not be 6+1.
    found = packing.complete_bins(dict.fromkeys([13, 12, 10, 9, 6, 4, 3, 2, 1], 1), 20)
    assert sum(f.times for f in found) == 3


def test_fillings_may_be_used_less_often_than_possible():
    lengths = [29, 29, 27, 27, 14, 14, 14, 8, 8, 8, 8]
    assert sum(f.times for f in packing.complete_bins({n: lengths.count(n) for n in lengths}, 50)) == 4


def test_best_fit_takes_the_tightest_sequence():
    draw = random.Random(9)
    for _ in range(200):
        items = sorted((draw.randint(1, 25) for _ in range(draw.randint(1, 40))), reverse=True)
        rooms = []
        for length in items:
            fitting = [room for room in rooms if room >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append(min(fitting, default=30) - length)
        found = packing.best_fit({length: items.count(length) for length in items}, 30)
        assert sorted(30 - sum(n * c for n, c in f.lengths) for f in found for _ in range(f.times)) == sorted(rooms)


def test_very_long_white_space(spark):
    text = "a" + " " * 2_000_000 + "b\n" + "\n" * 300_000
    ids = np.array([*ids_of(text), 2], "<u4")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    rows = packing.pack(packing.encode_pieces(docs, default_vocabulary())).collect()
    assert sum(r.length for r in rows) == len(ids)
    assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in rows)
    assert token_counts.length_histogram(docs, default_vocabulary()).first().n_tokens == len(ids) - 1


def test_token_totals_for_every_limit(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string")
    lengths = [len(ids_of(text)) for text in ODD_TEXTS]
    histogram = token_counts.length_histogram(docs, default_vocabulary())
    totals = token_counts.totals_by_limit(histogram)
    rows = {r.n_tokens: r for r in totals.collect()}
    assert set(rows) == set(lengths) and len(encode(ODD_TEXTS[-1], default_vocabulary())) == max(lengths)
    for limit, r in rows.items():
        assert r.documents_from == sum(n >= limit for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= limit)
        assert r.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert abs(r.share_within - sum(n <= limit for n in lengths) / len(lengths)) < 1e-9
    cut = {r.context_limit: r.tokens for r in token_counts.truncated_totals(histogram, [0, 3, 7]).collect()}
    assert cut == {limit: sum(min(n, limit) for n in lengths) for limit in (0, 3, 7)}
    assert token_counts.length_quantiles(totals, [0.5]).first().n_tokens == sorted(lengths)[(len(lengths) - 1) // 2]
    assert token_counts.totals_by_limit(token_counts.length_histogram(docs.limit(0), default_vocabulary())).count() == 0
