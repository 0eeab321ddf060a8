"""Token alignment, the conversation trie and mixing against plain versions, on small rows made up here."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import reduce
from itertools import accumulate

import pytest

from tessera.llm.curriculum import mix, source_targets
from tessera.llm.prefix_trie import SpillingQueue, conversation_trie
from tessera.llm.token_alignment import Fragment, align_tokens, cut_ranges, join

TEXTS = [None, "", " ", "one", "one", "Hello, world. It's 3.14 o'clock\n\n  then", "a ▁ mark", "<|endoftext|> and <s>", "naïve café 東京 🙂🙂 " * 30,
         "word\tand more, of the. same\nline " * 200, "x" * 9000, "end ", "\n\nlines\r\n  "]


def plain_alignment(texts, a, b, a_bytes, b_bytes):
    found, often = [], Counter()
    for text in texts:
        whole = f" {text}".encode() if text else b""
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        ends = [list(accumulate(len(size[i]) for i in x)) for x, size in zip(ids, (a_bytes, b_bytes))]
        if not text or b"".join(a_bytes[i] for i in ids[0]) != whole or b"".join(b_bytes[i] for i in ids[1]) != whole:
            found.append(None)
            continue
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, ids[0][i:k])) + "|" + ",".join(map(str, ids[1][j:m])))
            links.append((ids[0][k - 1], ids[1][m - 1]))
            i, j = k, m
        often.update(links)
        found.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (_, y), n in often.items():
        most[y] = max(most[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if not f else
            (*f[:3], f[2], sum(often[link] == most[link[1]] for link in f[3]), sum(often[link] for link in f[3]), f[4]) for f in found]


@pytest.mark.parametrize(("range_bytes", "common_pairs"), [(1 << 19, 1 << 20), (500, 40)])
def test_alignment_equals_whole_encoding(spark, range_bytes, common_pairs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from tessera.llm.token_alignment import TokenizerPair

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    want = plain_alignment(TEXTS, a, b, *TokenizerPair.load(tuple(paths)).entries)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string, row int").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *paths, range_bytes, common_pairs).collect()}
    assert got == dict(enumerate(want))
    assert align_tokens(docs.limit(0), *paths).count() == 0


def test_joining_fragments_is_associative():
    parts = [Fragment(None, (b"a", b"b")), Fragment(1, (b"c", b""), (b"d", b"")), Fragment(None, (b"", b"e")), Fragment(3, (b"f", b"g"), (b"", b"h"))]
    whole = reduce(join, parts)
    assert whole == Fragment(1, (b"ac", b"b"), (b"", b"h"), ((3, (b"df", b"eg")),))
    assert join(parts[0], join(parts[1], join(parts[2], parts[3]))) == whole == join(join(parts[0], parts[1]), join(parts[2], parts[3]))


def test_ranges_cover_a_text_and_begin_between_words():
    text = (" some words" * 40 + "x" * 700 + " and more" * 40).encode()
    ranges = list(cut_ranges(text, 100, 20))
    assert [r[1] for r in ranges[1:]] == [r[2] for r in ranges[:-1]] and ranges[0][1] == 0 and ranges[-1][2] == len(text)
    assert all(begin <= low < high <= end and text[begin:begin + 1] == b" " for begin, low, high, end in ranges)


def plain_trie(rows, more):
    conversations = defaultdict(list, {c: [] for c in more})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {node: ",".join(str(c) for c in some if paths[c] == node) for node, some in members.items()}
    return sorted((some[0], len(node), members[node[:-1]][0] if node else -1, len(some), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, some in members.items())


@pytest.mark.parametrize("queue_limit", [200_000, 3])
def test_trie_equals_plain_version(spark, queue_limit):
    # Chat turns invented for this test.
    rows = [(c, t, "user" if t % 2 else None, f"text {t if c % 3 else c % 7} é" if t < 6 else None) for c in range(60) for t in range(c % 9)]
    rows += [(7, None, "system", "first"), (None, 1, "user", "of no conversation"), *[(200 + c, 0, "user", "same") for c in range(300)],
             *[(900, t, "user", str(t)) for t in range(500)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    more = spark.createDataFrame([(c,) for c in [1, 1000, 1001]], "conv_id long")
    trie = conversation_trie(turns, more, queue_limit)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect()) == plain_trie(rows, [1, 1000, 1001])
    assert conversation_trie(turns.limit(0)).count() == 0


def test_queue_returns_all_messages_in_order(spark, scratch):
    queue = SpillingQueue(f"file://{scratch}/queue", 10)
    keys = [(i * 37 % 101).to_bytes(2) for i in range(101)]
    for key in keys:
        queue.push(key, (key,))
    assert queue.runs and [queue.pop()[0] for _ in range(len(queue))] == sorted(keys)


def schedules(spark, **weights):
    return spark.createDataFrame([(None if s == "none" else s, [(0.0, float(a)), (1.0, float(b))]) for s, (a, b) in weights.items()],
                                 "source string, schedule array<struct<at: double, weight: double>>")


def test_targets_share_what_small_sources_lack(spark):
    sizes = spark.createDataFrame([("=a", 100), ("=b", 1000), ("=c", 1000), ("=d", 0), ("=e", 50)], "name string, source_size long")
    got = {r.name: r.target for r in source_targets(sizes, schedules(spark, a=(5, 5), b=(1, 3), c=(1, 1), d=(2, 2))).collect()}
    # 1.5 * 2150 words; a gives twice its size, the other 3025 are shared two to one up to twice the size of b.
    assert got == {"=a": 200, "=b": 2000, "=c": 1025, "=d": 0, "=e": 0}


def test_mix_meets_targets_and_follows_schedules(spark):
    rows = [(i, " ".join(["w"] * (i % 50)), None if i % 4 == 0 else "ab"[i % 2], "x") for i in range(1200)] + [(5000, None, "a", "x"), (None, "one word", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, name string").repartition(4)
    plan = schedules(spark, a=(3, 0), b=(0, 1), none=(1, 1))
    got = mix(docs, plan).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in mix(docs.repartition(7), plan).collect()]
    first = [r for r in got if r.take in (None, 1)]
    assert len(first) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in first)
    positions = [r.position for r in got if r.position is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    for source in ("a", "b", None):
        some = [r for r in got if r.source == source]
        assert sum(r.words or 0 for r in some) == round(some[0].target) == sum(r.taken for r in some if r.take in (None, 1))
        # Half of a falling schedule's words come before 1 - sqrt(1/2), of a rising one's before sqrt(1/2).
        half = next(r.position for r, n in zip([r for r in some if r.take], accumulate(r.words for r in some if r.take)) if n >= some[0].target / 2)
        assert abs(half - {"a": 0.293, "b": 0.707, None: 0.5}[source]) < 0.03
    assert mix(docs.limit(0), plan).count() == 0
