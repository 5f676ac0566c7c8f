"""The corpus operators against brute-force versions on small, odd inputs."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tributa.llm import near_dedup
from tributa.llm.exact_dedup import exact_duplicates, without_duplicates
from tributa.llm.language_id import identify_languages, learn_languages
from tributa.llm.language_model import count_tokens as count_words
from tributa.llm.language_model import learn_language, score_texts
from tributa.llm.mixing import mix_sources, mixed_documents
from tributa.llm.packing import pack
from tributa.llm.token_counts import count_tokens
from tributa.llm.topk_search import nearest
from tributa.llm.toxicity import learn_toxicity, score_toxicity, without_toxic
from tributa.llm.url_filters import judge_urls

DOCS = "doc_id long, text string, lang string, source string, row long, norm string"
BLANKS = r"[\x20\x09-\x0D]+"


def invented(n: int, seed: int = 5) -> list[tuple]:
    """Made-up texts: copies, near copies, blanks, empty and null texts, one very long text, repeated and null ids."""
    r = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta.", "épsilon", "ZETA", "eta", "theta!", "日本", "x"]
    texts = [" ".join(r.choices(words, k=r.choice([1, 2, 3, 8, 60, 200]))) for _ in range(n // 2)]
    texts += ["", " ", None, " \n\t", "one  two", "one two", " one two", "\x00", "word " * 60_000]
    while len(texts) < n:
        words_of = (r.choice(texts) or "a").split(" ")[:500]
        words_of[r.randrange(len(words_of))] = r.choice(words)
        texts.append(r.choice([" ", "\n"]).join(words_of))
    ids = [*range(n - 2), None, 3]
    r.shuffle(ids)
    return [(i, t, r.choice(["en", None]), r.choice(["s1", "s1", "s1", "s2", None]), 1, "n") for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(160), DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def norm(text: str | None) -> str:
    return re.sub(BLANKS, " ", text or "")


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_duplicates_also_when_chunk_hashes_clash(docs, none, bits):
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[norm(r.text)].append(r.doc_id)
    least = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = Counter((r.doc_id, least[norm(r.text)], len(groups[norm(r.text)]), r.doc_id == least[norm(r.text)], digest(norm(r.text))) for r in rows)
    assert Counter(map(tuple, exact_duplicates(docs, bits).collect())) == want
    assert exact_duplicates(none, bits).count() == 0


def test_without_duplicates_keeps_one_row_of_each_text(docs, none):
    kept = without_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert Counter(norm(r.text) for r in kept.collect()) == Counter({norm(r.text) for r in docs.collect()})
    assert without_duplicates(none).count() == 0


def test_mix_comes_near_the_targets(docs, none, spark):
    many = docs.union(spark.range(4000).select("id", F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")), F.lit("en"), F.concat(F.lit("s"), F.col("id") % 7), F.lit(1), F.lit("n")))
    found = mix_sources(many).collect()
    taken, target, size, most = Counter(), {}, {}, Counter()
    for r in found:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        most[r.source] = max(most[r.source], r.size)
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 2 * most[s] + 10 and target[s] <= 2 * size[s] + 1e-6 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    weight = dict(zip(sorted(s for s in target if s) + [None], [3, 1, 2] * 9, strict=False))
    below = {round(target[s] / weight[s], 3) for s in target if target[s] < 2 * size[s] - 1e-6}
    assert len(below) == 1 and all(2 * size[s] / weight[s] <= min(below) + 1e-3 for s in target if target[s] >= 2 * size[s] - 1e-6)
    assert Counter(map(tuple, found)) == Counter(map(tuple, mix_sources(many.repartition(3)).collect()))
    assert mix_sources(none).count() == 0
    assert mixed_documents(docs).columns == docs.columns and mixed_documents(none).count() == 0


@pytest.mark.parametrize("block", [128, 4])
def test_near_duplicates_equal_all_pairs(docs, none, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    sets = {}
    for r in unique.collect():
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.split(BLANKS, r.text or "") if w]
        sets[r.doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if x == high else x for i, x in root.items()}
    want = {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert set(map(tuple, near_dedup.near_duplicates(unique, 3, 85).collect())) == want
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(docs).count() == docs.count()
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns


def test_token_counts_equal_the_library(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, r = Tokenizer.from_file(path), random.Random(1)
    marks = ["a", "é", "'s", "'LL", " ", "  ", "\n", "\t", "\xa0", "　", " ", "\x1c", "\x85", "1", "²", "!", "“", "中文", "́", "<|endoftext|>", "the", "\x00"]
    odd = docs.sparkSession.createDataFrame([(i, "".join(r.choices(marks, k=r.randrange(15)))) for i in range(3000)], "doc_id long, text string")
    for df in (docs, odd):
        want = Counter((x.doc_id, len((x.text or "").encode()), len(tokenizer.encode(x.text or "", add_special_tokens=False).ids)) for x in df.collect())
        assert Counter(map(tuple, count_tokens(df, path).collect())) == want
    assert count_tokens(none, path).count() == 0


def test_packed_pieces_give_back_every_document(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(docs, path, end_id=1, length=64).collect()
    ids = lambda r: [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)]
    stream = [x for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)) for x in ids(r)]
    assert all(len(ids(r)) == r.length and r.offset + r.length <= 64 for r in pieces)
    at = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.sequence_id * 64 + r.offset == at["all"]
        at["all"] += r.length
    texts, start = Counter(), 0
    for i, x in enumerate(stream):
        if x == 1:
            texts[tuple(stream[start:i])] += 1
            start = i + 1
    assert texts == Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
    assert pack(none, path, end_id=1).count() == 0


def test_nearest_vectors_equal_all_scores(spark):
    r = random.Random(2)
    rows = [(i, [r.gauss(0, 0.3) for _ in range(6)]) for i in range(600)]
    rows += [(600, None), (601, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (602, [float("nan")] * 6), (603, [float("inf")] * 6), (604, []), (None, [0.1] * 6), (605, [0.5, 0.5]), (606, [0.0] * 6)]
    rows += [(i + 1000, v) for i, v in rows[:40]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(x * 256 // 1) for x in v] for i, v in rows if i is not None and v and all(x is not None and abs(x) < 9 for x in v)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert set(map(tuple, nearest(df, df.where("vec_id % 50 = 0"), row_block=100, query_block=4).collect())) == want
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("org", "/", "block"), (None, "/", "block"), ("net", "", "block")],
        "host string, path string, verdict string",
    )
    cases = {
        "https://a.example.org/es/x?q=/fr/": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "HTTP://EXAMPLE.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "block"),
        "http://org?x": ("org", "", None, "allow"),
        "http://a.net": ("a.net", "", "net", "block"),
        "http://com/": ("com", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    assert Counter(map(tuple, judge_urls(pages.union(pages), rules).collect())) == Counter({(i, *v): 2 for i, v in enumerate(cases.values())})
    assert judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0


def test_languages_of_held_out_texts(spark, base, docs, none):
    corpus = spark.read.parquet(f"{base}/documents.parquet")
    filters = learn_languages(corpus.where("doc_id % 4 != 0"))
    held_out = identify_languages(corpus.where("doc_id % 4 = 0"), filters).join(corpus, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "日本"), (5, "\xaa")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(odd, filters).collect()}
    assert [i for i in found if found[i] == "und"] == [1, 2, 3]
    assert identify_languages(none, learn_languages(none)).count() == 0 and identify_languages(docs, learn_languages(none)).count() == docs.count()


def test_more_than_64_languages(spark):
    """Each of 70 made-up languages has words of its own."""
    r = random.Random(3)
    words = {f"l{i}": ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(8)] for i in range(70)}
    texts = [(i, " ".join(r.choices(words[lang], k=30)), lang) for i, lang in enumerate(sorted(words) * 4)]
    corpus = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = identify_languages(corpus.where("doc_id < 70"), learn_languages(corpus.where("doc_id >= 70"))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in texts[:70]}


def test_toxicity_of_held_out_texts(spark, docs, none):
    corpus, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_toxicity(corpus.where("doc_id % 3 != 0"), labels.where("doc_id % 3 != 0"))
    scores = score_toxicity(corpus, model).join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    toxic, clean = ([r.score for r in scores if r.toxic == x] for x in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean) > 0.95
    assert sum(a >= 0.5 for a in clean) < 0.01 * len(clean)
    no_labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert without_toxic(docs, learn_toxicity(docs, no_labels)).count() == docs.count()
    assert score_toxicity(none, learn_toxicity(none, no_labels)).count() == 0


def test_language_model_is_better_than_counts_on_held_out_texts(spark, base, docs, none):
    corpus = spark.read.parquet(f"{base}/documents.parquet")
    counts = count_words(corpus.where("doc_id % 5 != 0"))
    found = score_texts(corpus.where("doc_id % 5 = 0"), learn_language(corpus.where("doc_id % 5 != 0"), counts), counts)
    base_score, score = found.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0
    few = count_words(docs)
    tokens = {r.doc_id: r.n_tokens for r in score_texts(docs, learn_language(docs, few, known=5), few).collect()}
    assert all(tokens[r.doc_id] == 1 + len([w for w in re.split(BLANKS, r.text or "") if w]) for r in docs.collect() if r.doc_id != 3)
    nothing = count_words(none)
    assert score_texts(docs, learn_language(none, nothing), nothing).where("n_known != 0").count() == 0
    assert score_texts(none, learn_language(none, nothing), nothing).count() == 0


def test_language_model_learns_from_every_token_of_a_large_corpus(spark):
    """Each rare pair of words occurs once among millions of tokens, and each must be learned."""
    pairs = [(f"first{i} second{i}",) for i in range(40)]
    filler = spark.range(0, 45, 1, 4).select(F.repeat(F.lit("a b "), 50_000).alias("text"))
    corpus = filler.union(spark.createDataFrame(pairs, "text string").coalesce(1))
    counts = count_words(corpus)
    asked = [(i, f"first{i} second{i}") for i in range(40)] + [(i + 40, f"first{i} second{(i + 1) % 40}") for i in range(40)]
    scored = score_texts(spark.createDataFrame(asked, "doc_id long, text string"), learn_language(corpus, counts), counts)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert [i for i in range(40) if score[i] <= score[i + 40]] == []


def test_language_model_chances_sum_to_one(spark):
    """Over all words of a small vocabulary and one unknown word, after the same context."""
    docs = spark.createDataFrame([(1, "a b c a b a"), (2, "b c d"), (3, None)], "doc_id long, text string")
    counts = count_words(docs)
    model = learn_language(docs, counts)
    ends = ["a", "b", "c", "d", "unknown"]
    one = score_texts(spark.createDataFrame(list(enumerate(ends)), "doc_id long, text string"), model, counts)
    # A text of one word also has an end; the chance of the empty text is that of an end at once.
    assert one.count() == 5 and one.where("score >= 0").count() == 0
    import numpy as np

    from tributa.llm.language_model import END, contexts

    context = np.repeat(contexts(np.array([END]), np.array([0, 1])), len(model.known), axis=0)
    rank = model.look_up(model.known)[1]
    assert sorted(rank) == list(range(len(model.known)))
    frequent = 10 ** model.weights.log10(context, rank)
    other = 10 ** model.weights.log10(context[:1], np.array([len(model.known)]))
    assert frequent.sum() + other[0] == pytest.approx(1, abs=1e-3)
