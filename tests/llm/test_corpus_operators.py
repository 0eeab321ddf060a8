"""Every operator against a plain version or an exact round trip, on small rows
made up here: nulls, blanks, repeats, near copies and a long text."""

import base64
import hashlib
import os
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import (digest_index, divergence, licences, minhash, packing, piece_transducer, subword_classifier,
                         suffix_levels, text_arrays, url_filter, warc_archive)
from tessera.llm.components import connected_components
from tessera.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, kept string, component long"


def invented_texts():
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefghilmnoprstuvé", k=draw.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=n)) for n in (3, 4, 60, 80, 120, 200, 300, 4000)]
    near = texts[5].split()
    near[100] = "changed"
    shared = texts[6][:200]
    return [None, "", " \t\n", "one", "One", *texts, texts[4], texts[4].replace(" ", "\n\t "), " ".join(near),
            f"{texts[2]} {shared} end", f"{shared}\n{shared}", "again again again " * 40, "ein | * $ <b>\nein | * $ <b>\n\n"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 3 else "xx", "no", 5) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_rule_counts(docs, no_docs, texts):
    got = by_id(divergence.judge_divergence(docs))
    for i, text in texts.items():
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        often, lines = Counter(triples), [line for line in text.split("\n") if line.strip(" \t")]
        repeats = len({i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)})
        assert got[i][1:6] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats)
        assert got[i].base_failed == (len(words) < 50 or 2 * repeats > len(words)) and not (got[i].kept and got[i].base_failed)
    assert divergence.judge_divergence(no_docs).count() == 0


def test_distance_is_zero_for_equal_shares_and_one_for_disjoint_ones():
    assert divergence.jensen_shannon(np.array([[2, 2, 0], [0, 0, 5], [0, 0, 0]]), np.array([1., 1., 0.])).tolist() == [0, 1, 0]


def invented_language(draw, lang, documents):
    vocabulary = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)]
    return [(" ".join(draw.choices(vocabulary, k=220)), lang) for _ in range(documents)]


def test_every_language_has_a_reference(spark):
    draw = random.Random(7)
    rows = [(i, *row) for i, row in enumerate(row for n in range(210) for row in invented_language(draw, f"l{n}", 12))]
    judged = divergence.judge_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4))
    assert judged.where("NOT kept").count() == 0


def test_few_documents_are_not_their_own_reference(spark):
    draw = random.Random(8)
    rows = [(i, *row) for i, row in enumerate(invented_language(draw, "aa", 40) + invented_language(draw, "rare", 1))]
    judged = divergence.judge_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(2))
    assert [r.doc_id for r in judged.where("NOT kept").collect()] == [40]


def test_documents_of_a_small_language_stay_and_a_stray_one_goes(spark):
    draw = random.Random(9)
    rows = invented_language(draw, "aa", 60) + invented_language(draw, "small", 9) + invented_language(draw, "stray", 1)
    # The stray document is made up of characters that no language here uses so often.
    rows[-1] = (" ".join("".join(draw.choices("ABC!?%", k=6)) for _ in range(220)), "stray")
    judged = divergence.judge_divergence(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string"))
    assert [r.doc_id for r in judged.where("NOT kept").collect()] == [69]


def test_long_words_of_two_letters_have_different_hashes():
    # Made-up text: two opposite Thue-Morse words, whose plain polynomial hashes modulo 2^64 agree.
    word = np.array([bin(i).count("1") % 2 for i in range(4096)], np.uint8)
    data = np.concatenate([word + 97, [32], 98 - word, [32], word + 97]).astype(np.uint8)
    first = np.array([0, 4097, 8194])
    for size in (1 << 20, 5000, 1000):
        hashes = text_arrays.span_hashes(data, first, first + 4096, size)
        assert hashes[0] == hashes[2] != hashes[1] and hashes[0] == text_arrays.span_hashes(data, first, first + 4096)[0]


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_exact_duplicates_of_a_table_come_through_the_index(spark, docs, no_docs, texts, batches):
    tables = len(spark.catalog.listTables())
    got, groups = by_id(digest_index.exact_duplicates(docs, batches)), {}
    for i, text in texts.items():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    assert {i: r[1:4] for i, r in got.items()} == {i: (m[0], len(m), i == m[0]) for m in groups.values() for i in m}
    assert digest_index.exact_duplicates(no_docs, batches).count() == 0 and len(spark.catalog.listTables()) == tables


def test_digest_index_over_batches(spark, docs, no_docs, texts):
    path = fresh_dir(spark, "index")
    index = digest_index.DigestIndex(spark, path.rpartition("/")[2].replace("-", "_"), path, buckets=4)
    got = by_id(index.add(docs))
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    for text, members in groups.items():
        for i in members:
            assert got[i][1:] == (members[0], len(members), i == members[0], hashlib.sha256(text.encode()).hexdigest())
    later = spark.createDataFrame([(-1, "one"), (-2, "never seen"), (-3, "never seen")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in index.add(later).collect()} == {-1: 3, -2: -3, -3: -3}
    assert index.rows().count() == len(groups) + 1 and index.add(no_docs).count() == 0


def test_packing_holds_every_token_once(docs, no_docs, texts):
    from tokenizers import Tokenizer
    encoder, pieces, sequences = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), {}, {}
    for r in packing.pack(docs, tokenizer("word_bpe_49k.json"), window=256, open_windows=2).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids, at = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert packing.pack(no_docs, tokenizer("word_bpe_49k.json")).count() == 0


def test_classifier_learns_and_scores_any_text(docs, no_docs):
    draw = random.Random(1)
    texts = ["".join(draw.choices("abcde " if i % 2 else "vwxyz ", k=200)) for i in range(120)]
    model = subword_classifier.train(pa.array(texts[:80]), np.arange(80) % 2)
    rows = docs.sparkSession.createDataFrame(list(enumerate(texts[80:])), "doc_id long, text string")
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in subword_classifier.score(rows, model).collect())
    scores = by_id(subword_classifier.score(docs, model))
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores.values()) and scores[0].score == scores[1].score
    assert subword_classifier.score(no_docs, subword_classifier.train(pa.array([], pa.string()), np.zeros(0))).count() == 0


def test_repeated_passages_are_cut(docs, no_docs, texts):
    got, seen = by_id(suffix_levels.cut_repeated_passages(docs)), set()
    for i, text in texts.items():
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert got[i][1:] == (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    assert suffix_levels.cut_repeated_passages(no_docs).count() == 0


def test_levels_report_what_an_earlier_array_has():
    levels, seen = suffix_levels.Levels(), set()
    draw = np.random.default_rng(5)
    for _ in range(40):
        keys = np.unique(draw.integers(0, 2000, 50).astype(np.uint64))
        assert set(levels.add(keys).tolist()) == seen & set(keys.tolist())
        seen |= set(keys.tolist())
    assert len(levels.levels) < 12


def test_archive_returns_exact_records(spark):
    rows = [(1, "http://a.test/\r\nx", "<p>é</p>"), (2, None, None), (3, "b", ""), (4, "c", "<p>é</p>"), (5, "d", "x" * 100_000)]
    path = fresh_dir(spark, "archive")
    warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    archive = warc_archive.read_archive(spark, path)
    got = by_id(warc_archive.describe(archive))
    for i, _, html in rows:
        data, first = (html or "").encode(), {4: 1, 3: 2}.get(i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i][1:] == (len(data), digest, "revisit" if first else "response", first)
    record = bytes(by_id(warc_archive.records(archive))[1].record)
    header, block = record.split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\n") and b"http://a.test/%0D%0Ax" in header and block == "<p>é</p>".encode() + b"\r\n\r\n"


def test_repeated_page_rows_keep_their_number(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "b", "x"), (2, "b", "y"), (None, None, "z"), (None, "c", "z"), (3, "d", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for some in (pages, pages.limit(0)):
        path = fresh_dir(spark, "archive")
        warc_archive.write_archive(some, path)
        got = [(r.page_id, r.record_type, r.refers_to) for r in warc_archive.describe(warc_archive.read_archive(spark, path)).collect()]
        assert sorted(got, key=str) == (sorted([(1, "response", None)] * 2 + [(2, "revisit", 1), (2, "response", None), (3, "revisit", 2)]
                                               + [(None, "response", None)] * 2, key=str) if some is pages else [])


def test_licences_match_whatever_their_form(spark):
    notice = dict(licences.KNOWN)["ISC"]
    isc = next(text for name, text in licences.KNOWN if name == "ISC")
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + isc.upper().replace(",", " ;")), (2, "text\n* released under the MIT LICENCE\nmore"),
            (3, None), (4, ""), (5, "not " + notice)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark))
    assert {(r.doc_id, r.licence, r.whole_text) for r in found.collect()} == {(1, "ISC", True), (2, "MIT", False)}


def test_entire_licences_match_in_any_wrapping_and_with_any_holder(spark):
    # Copies of real licences with invented holders.
    mit, rows, expected = licences.KNOWN[0][1], [], []
    for head in ("(c) 2024 Acme", "© 2024 Acme", "©2024 Acme", "Copyright Acme Inc.", "Copyright (c) 2024, Acme\nAll rights reserved."):
        rows.append(f"{head}\n\n{mit}")
        expected.append("MIT")
    rows.append(mit.replace("\n", " ").replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS"))
    expected.append("MIT")
    bsd = (licences.TEXTS / "BSD-3-Clause.txt").read_text()
    rows.append("BSD 3-Clause License\n\n" + bsd.replace("the University", "Acme").replace("THE REGENTS AND CONTRIBUTORS", "THE COPYRIGHT HOLDERS AND CONTRIBUTORS")
                .replace("THE REGENTS OR", "THE COPYRIGHT HOLDER OR").replace("The Regents of the University of California", "2024 Acme"))
    expected.append("BSD-3-Clause")
    for path in sorted(licences.TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        for width in (60, 72, 100):
            rows.append("\n\n".join(part if "opyright (" in part or "opyright [" in part else textwrap.fill(part, width, break_on_hyphens=False, break_long_words=False)
                                    for part in re.split(r"\n\s*\n", text)))
            expected.append(path.stem)
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), licences.known_licences(spark))
    whole = {r.doc_id: r.licence for r in found.where("whole_text").collect()}
    assert [(i, name) for i, name in enumerate(expected) if whole.get(i) != name] == []


def test_pieces_are_those_of_the_library(docs, texts):
    import sentencepiece
    path = tokenizer("piece_bpe_32k.model")
    library, encoded = sentencepiece.SentencePieceProcessor(model_file=path), piece_transducer.encode_pieces(docs, path)
    odd = ["  two  spaces ", "def f(x):\n\treturn x, 5.0...", "日本 😀", "<s> <0x41>"]
    machine = piece_transducer.PieceTransducer.load(path)
    for text in odd:
        assert np.frombuffer(machine.encode(text), "<u4").tolist() == library.encode(text) and machine.decode(machine.encode(text)) == text
    for r in encoded.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id] or "")
    assert {r.doc_id: r.text for r in piece_transducer.decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in texts.items()}


def test_models_with_user_defined_pieces_are_refused(scratch):
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.pieces[-1].type = model.SentencePiece.USER_DEFINED
    with open(f"{scratch}/defined.model", "wb") as file:
        file.write(model.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        piece_transducer.PieceTransducer(f"{scratch}/defined.model")


def test_url_rules_and_models(spark):
    rows = [(i, f"https://www.example.com/en/good{i}") for i in range(40)] + [(40 + i, f"http://x.net/es/casino{i}") for i in range(40)]
    rows += [(100, None), (101, "no host"), (102, "HTTP://EXAMPLE.com/en/a?b"), (103, "x://evilexample.com"), (104, "https://www.other.org/en/good7"),
             (105, "http://x.org/es/casino7")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = by_id(url_filter.filter_urls(pages))
    assert got[0][1:5] == ("www.example.com", "/en/good0", "www.example.com/en/", "allow")
    assert got[40][3:5] == ("net/es/", "block") and got[100][1:4] == got[101][1:4] == ("", "", None)
    assert got[102][1:5] == ("example.com", "/en/a", "example.com/en/", "block") and got[103][1:4] == ("evilexample.com", "", None)
    assert (got[104].verdict, got[105].verdict) == ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_url_ratios_are_those_of_exact_counts(spark):
    # Invented URLs with more distinct contexts than a table of 32768 slots could hold apart.
    draw = random.Random(5)
    urls = ["http://{}/{}".format(host, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40)))
            for host in ("a.com", "b.net/es", "c.org") for _ in range(700)]
    seen, follow = Counter(), Counter()

    def steps(url):
        padded = "\0" * 5 + url
        return [(padded[i + 5 - n:i + 5], padded[i + 5]) for i in range(len(url)) for n in range(6)]

    for i, url in enumerate(urls[:1400]):
        for context, last in steps(url):
            seen[i < 700, context] += 1
            follow[i < 700, context, last] += 1
    got = by_id(url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)))
    for i in range(0, len(urls), 50):
        total, likely = 0, {}
        for context, last in steps(urls[i]):
            for good in (True, False):
                before = likely[good] if context else 1 / 256
                likely[good] = (follow[good, context, last] + 4 * before) / (seen[good, context] + 4)
            if len(context) == 5:
                total += np.log(likely[True]) - np.log(likely[False])
        assert got[i].ratio == pytest.approx(total / len(urls[i]), abs=1e-9)


def test_near_duplicates_are_those_of_brute_force(docs, no_docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    component[i] = min(component[i], component[j])
    got = by_id(minhash.near_duplicates(docs))
    assert {i: r[1:] for i, r in got.items()} == {i: (len(sets[i]), component[i], component[i] == i) for i in texts}
    assert minhash.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61), (61, 60)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 1) for i in range(1, 41)} | {(60, 60), (61, 60)}


def test_sets_differ_in_at_least_as_many_shingles_as_odd_cells():
    from tessera.llm.minhash import odd_cells

    draw = np.random.default_rng(3)
    for size, other in [(0, 5), (147, 147), (3000, 2900)]:
        pool = draw.integers(0, 1 << 63, 4000, np.uint64) * np.uint64(2)
        a, b = draw.choice(pool, size, replace=False), draw.choice(pool, other, replace=False)
        differing = sum(int(x).bit_count() for x in (odd_cells(a) ^ odd_cells(b)).view(np.uint64))
        assert differing <= len(np.setxor1d(a, b))


def test_comparing_passages_takes_little_more_memory_than_their_hashes():
    # Random bytes made up for the test; the second chunk has the first one's passages again, under greater ids.
    text = np.random.default_rng(5).integers(0, 256, 1_000_000, np.uint8).tobytes()
    compress = suffix_levels._ZSTD.compress
    rows = [{"range": 0, "chunk": k, "text": compress(text, asbytes=True), "sizes": np.full(1000, 1000, np.uint16).tobytes(),
             "docs": compress(np.arange(k * 1000, k * 1000 + 1000).tobytes(), asbytes=True)} for k in (0, 1)]
    table = pa.Table.from_pylist(rows)
    suffix_levels._repeated(table, 50)
    tracemalloc.start()
    answers = suffix_levels._repeated(table, 50).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    flags = [suffix_levels.unpacked([a], 951_000) for a in answers]
    assert not flags[0].any() and flags[1].all()
    assert peak < 40 * 2 * 951_000, peak
