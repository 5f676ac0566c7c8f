"""Set join, importance resampling, conversation repair and word hashes against brute-force versions."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.test_operators import BLANKS, DOCS, invented
from tributa.llm import set_join
from tributa.llm.conversation_repair import cheapest_edits, repair_conversations
from tributa.llm.importance import resample
from tributa.llm.near_dedup import near_duplicates
from tributa.llm.words import word_hashes

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = {r[0]: r for r in invented(240, seed=9) if r[0] is not None}
    return spark.createDataFrame(list(rows.values()), DOCS).repartition(5).cache()


@pytest.mark.parametrize(("texts", "frequent"), [(128, 1 << 19), (3, 4)])
def test_set_join_equals_all_pairs(docs, spark, texts, frequent, monkeypatch):
    monkeypatch.setattr(set_join, "TEXTS", texts)  # also with groups of a few texts
    monkeypatch.setattr(set_join, "FREQUENT", frequent)
    sets = {}
    for r in docs.collect():
        words = [w for w in re.split(BLANKS, (r.text or "").translate(LOWER)) if w]
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if x == high else x for i, x in root.items()}
    found = set_join.similar_groups(docs)
    assert set(map(tuple, found.collect())) == {(i, len(s), root[i]) for i, s in sets.items()}
    assert len(set(root.values())) < len(root) - 20


def test_set_join_of_odd_rows(spark, docs):
    assert set_join.similar_groups(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (1, None), (2, " "), (3, "a b"), (3, "a b"), (4, "A\tb")], "doc_id long, text string")
    assert Counter(map(tuple, set_join.similar_groups(odd).collect())) == Counter([(None, 1, None), (1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 1, 3), (4, 1, 3)])


def test_set_join_links_near_copies_to_the_least_changed_one(spark, monkeypatch):
    base = [f"w{i}" for i in range(300)]  # texts made up for the test: each copy has six words of its own
    copies = [[f"own{c}x{i}" if i % 50 == c else w for i, w in enumerate(base)] for c in range(5, 45)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate([*copies, base])], "doc_id long, text string").coalesce(1)
    asked, search = [], set_join._qualifying
    monkeypatch.setattr(set_join, "_qualifying", lambda *args: asked.append(search(*args)) or asked[-1])
    assert {r.component_id for r in set_join.similar_groups(docs).collect()} == {0}
    assert asked[0].count() == 0  # nothing is left to compare all copies with each other for


def test_resampling_equals_a_plain_version(docs, spark):
    target = spark.createDataFrame([("Alpha beta 日本 x1",), (None,), ("alpha épsilon",)], "text string")
    buckets = lambda t: [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))]
    own = {r.doc_id: buckets(r.text) for r in docs.collect()}
    s, t = Counter(b for x in own.values() for b in x), Counter(b for r in target.collect() for b in buckets(r.text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = {}
    for i, x in own.items():
        h, weight = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16), sum(map(gain, x))
        rows[i] = (len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    drawn = sorted((-score, i) for i, (n, _, score) in rows.items() if n >= 20)
    rank = {i: n for n, (_, i) in enumerate(drawn[: 30 * len(drawn) // 100], 1)}
    assert len(rank) > 10
    assert set(map(tuple, resample(docs, target, percent=30).collect())) == {(i, *r, rank.get(i)) for i, r in rows.items()}
    assert resample(docs.limit(0), target).count() == 0 and resample(docs, target.limit(0)).count() == docs.count()
    odd = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, None)], "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in resample(odd, target, percent=100).collect()) == [0, 1, 2]


def searched(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least cost and edits, by a search over all edits in order of cost and letters."""
    legal, begun, heap, done = re.compile("(s?(ua)+)?"), re.compile("(s?(ua)*u?)?"), [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and legal.fullmatch(roles):
            return cost, edits
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(3, "I", at, r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((4, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [(extra, "K", at + 1, initial or "?"), *((3 + extra, "R", at + 1, r) for r in "ua")]
        for price, letter, to, role in steps:
            if begun.fullmatch(roles + role):
                heapq.heappush(heap, (cost + price, edits + letter, to, roles + role))


def test_repairs_are_the_cheapest():
    r = random.Random(4)
    for _ in range(1500):
        turns = [(r.choice("suuuaaat") if r.random() > 0.02 else "", r.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(r.randrange(9))]
        cost, edits = cheapest_edits(turns)
        assert (cost, "".join(x for x, _ in edits)) == searched(turns), turns


def test_repaired_conversations(spark):
    """Made-up chats: turns out of order, doubled, without a number, a role or a text."""
    turns = [
        (1, 2, "assistant", "Yes."), (1, 1, "user", "Is it?"), (1, 0, "system", "Be brief."), (1, 2, "assistant", "Yes."), (1, 5, "user", "And this one"),
        (2, None, None, None), (3, 0, "user", "Hi!"), (None, 0, "assistant", "Hello."),
    ]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:-1] + ([tuple(t) for t in r.turns],) for r in repair_conversations(df).collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 8, "KKKDD", [("system", "Be brief."), ("user", "Is it?"), ("assistant", "Yes.")]),
        2: (0, 1, 0, 0, 0, 4, "D", []),
        3: (0, 0, 0, 0, 0, 3, "KI", [("user", "Hi!"), ("assistant", "")]),
        None: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Hello.")]),
    }
    assert repair_conversations(df.limit(0)).count() == 0


def test_regular_words_have_hashes_of_their_own(spark):
    """Thue-Morse words, which clash in any polynomial hash modulo a power of two."""
    word = "a"
    for _ in range(11):
        word += word.translate({97: 98, 98: 97})
    pairs = [word[:n] for n in (1024, 2048)] + [word[:n].translate({97: 98, 98: 97}) for n in (1024, 2048)]
    hashes, _ = word_hashes(pa.array(pairs + ["x" * i for i in range(1, 300)]))
    assert len(np.unique(hashes)) == len(hashes)
    two = spark.createDataFrame(list(enumerate(pairs)), "doc_id long, text string")
    assert near_duplicates(two).where("kept").count() == 4
