import os
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from carelens.llm import language_mix, minhash, packing, phrase_fingerprint, piece_sampling, textscan, token_matrix, warc
from carelens.llm.tokens import encoder

# Invented texts with empty, repeated, very long and unusual contents.
ODD = ["", None, " ", "a", "it's we'll  they're 'quoted'  \n\n x", "''s don't''s", "a  b\t\tc \n", "　 x y", "l'été 12 345abc _a_ 日本語 't",
       "'", "'s", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext|>'s <|endoftext", "|> x", "\r\n a", "🙂🙂 x'S", "▁x ▁", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_chunk(texts):
    return next(textscan.text_chunks(pa.array(texts, pa.string()), 1 << 30))[1:]


def test_ids_equal_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    for _ in range(2):
        ids, at = encoder(vocabulary).encode(*one_chunk(ODD))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_chunks_cover_all_texts():
    parts = [d[o[i]:o[i + 1]].tobytes().decode() for _, d, o in textscan.text_chunks(pa.array(ODD), 16) for i in range(len(o) - 1)]
    assert parts == [t or "" for t in ODD]


def test_similar_sets_are_joined_like_by_brute_force():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 60, 60)
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.1, 0.3]), rng.integers(0, 2 ** 60, 60), base)) for _ in range(80)]
    joined = lambda pairs: _components(len(sets), pairs)
    brute = [(i, j) for i in range(80) for j in range(i) if 20 * len(np.intersect1d(sets[i], sets[j])) >= 17 * len(np.union1d(sets[i], sets[j]))]
    found = minhash.similar_pairs(np.concatenate(sets).astype(np.uint64), np.array([len(s) for s in sets]), Fraction(17, 20))
    assert brute and joined(found) == joined(brute)


def _components(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_packer_respects_all_limits_and_loses_nothing():
    rng = np.random.default_rng(5)
    packer, sizes = packing.Packer(64, 4, 40), rng.integers(1, 64, 300)
    for i, n in enumerate(sizes.tolist()):
        packer.add(packing.Piece(i, 0, np.arange(n, dtype=np.uint32), int(rng.integers(0, n + 1)), n))
    seen = [set() for _ in sizes]
    while packer.pool:
        row = packer.sequence()
        total = sum(len(p.ids) for p in row)
        assert total <= 64 and len(row) <= 4 and sum(len(p.ids) - p.unscored for p in row) <= 40 and total & (total - 1) == 0
        for p in row:
            assert not seen[p.doc] & set(p.ids.tolist())
            seen[p.doc] |= set(p.ids.tolist())
    assert [len(s) for s in seen] == sizes.tolist()


def test_best_fit_decreasing():
    sizes = np.random.default_rng(1).integers(1, 101, 500)
    rows = token_matrix.best_fit_decreasing(sizes, 100)
    assert sorted(i for r in rows for i in r) == list(range(500)) and max(sizes[r].sum() for r in rows) <= 100
    assert len(rows) <= np.ceil(sizes.sum() / 100) * 1.1
    assert token_matrix.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]


def test_sampled_pieces_follow_their_weights():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = piece_sampling.lattice(model, 1.0)
    points = np.frombuffer(" at".encode("utf-32-le"), dtype=np.uint32)
    n = 20000
    ids, counts = table.sample(points, np.zeros(n, dtype=np.int64), np.full(n, 3), np.arange(n, dtype=np.uint64) << np.uint64(20))
    ends = np.cumsum(counts)
    drawn = [tuple(ids[e - c:e]) for e, c in zip(ends, counts)]
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = sorted((i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))), key=lambda i: (-sp.get_score(i), i))
    weight = {i: 1 / (r + 10) for r, i in enumerate(plain)}
    ways = {w: np.prod([weight[i] for i in w]) for w in (tuple(sp.piece_to_id(p) for p in s) for s in (["▁at"], ["▁a", "t"], ["▁", "at"], ["▁", "a", "t"]))}
    for way, share in ways.items():
        assert drawn.count(way) / n == pytest.approx(share / sum(ways.values()), abs=0.02)


def test_long_runs_without_spaces_have_one_lattice(monkeypatch):
    # A made-up run of 30,000 characters, some without a piece; its first pieces follow the same law as those of the same run cut short.
    table = piece_sampling.lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 1.0)
    run = np.frombuffer((" theanswerisinthe" + "的是𓀀theanswer" * 2500).encode("utf-32-le"), dtype=np.uint32)
    ids, counts = table.sample(run, np.array([0]), np.array([len(run)]), np.array([5], dtype=np.uint64))
    assert table.decode(ids).decode() == run.tobytes().decode("utf-32-le") and counts.tolist() == [len(ids)]
    n = 4000
    short = run[:60]
    seeds = np.arange(n, dtype=np.uint64) << np.uint64(20)
    sample = lambda: table.sample(short, np.zeros(n, dtype=np.int64), np.full(n, 60), seeds)
    plain = sample()
    monkeypatch.setattr(piece_sampling, "RESCALE_EVERY", 1 << 30)
    assert all(map(np.array_equal, plain, sample()))


def test_equal_texts_have_equal_fingerprints_in_any_company():
    texts = [t or "" for t in ODD]
    assert phrase_fingerprint.fingerprints(texts) == [phrase_fingerprint.fingerprints([t])[0] for t in texts]


def test_phrases_do_not_depend_on_the_offset():
    rng = np.random.default_rng(2)
    text = bytes(rng.integers(97, 123, 4000).astype(np.uint8))
    names = []
    for lead in (b"", b"some other words before"):
        data = np.frombuffer(lead + text, dtype=np.uint8)
        phrases, at = textscan.BYTE_CODES[data], np.array([0, len(data)])
        for _ in range(3):
            phrases, at = phrase_fingerprint.parse_phrases(phrases, at)
        names.append(set(phrases.tolist()))
    assert len(names[0] & names[1]) > 0.9 * len(names[0])


def test_mixed_text_has_both_languages():
    english, german = "the cat and the dog were there with them ", "der hund und die katze waren nicht dort "
    counts = pa.Table.from_batches(language_mix._count([pa.record_batch([pa.array(["en", "de"]), pa.array([english * 50, german * 50])], names=["l", "t"])])).to_pandas()
    table = np.full((language_mix.BUCKETS, 2), 0.5)
    for r in counts.itertuples():
        table[r.bucket, ["de", "en"].index(r.lang)] += r.n
    shares = language_mix.language_shares(*one_chunk([english * 10, german * 10 + english * 10, "12 !", ""]), np.log(table / table.sum(axis=0)).astype(np.float32))
    assert shares[0].tolist() == [0, 1] and 0.4 < shares[1][0] < 0.6 and not shares[2:].any()


def test_url_keys_and_records():
    assert warc.url_key("HTTP://www.Blog.example.com:80/a b?q=1#top") == "com,example,blog)/a%20b?q=1"
    assert warc.url_key(None) == "-" and warc.url_key("http://[bad") == "http://[bad"
    body = b"WARC/1.1\r\n\r\n" * 20
    record = warc.parse_record(warc.record_bytes(7, "http://a/", body, "", None, "2020-01-01T00:00:00Z"))
    assert (record["page_id"], record["payload_bytes"], record["record_type"], record["refers_to"]) == (7, len(body), "response", None)
    revisit = warc.parse_record(warc.record_bytes(9, None, body, "ab", 7, "2020-01-01T00:00:00Z"))
    assert (revisit["payload_bytes"], revisit["payload_digest"], revisit["record_type"], revisit["refers_to"]) == (len(body), "ab", "revisit", 7)
