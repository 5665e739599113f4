"""Filter audits and vector codes against plain loops, languages against held-out texts and all label paths."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickguard.llm.filter_audit import audit_filters, union, union_sizes
from tickguard.llm.language_spans import best_path, identify_languages
from tickguard.llm.vector_codes import hilbert_order, vector_codes

BIG = 1 << 60


def audited(docs, labels):
    """The audit by removing rows one filter after the other, in every order."""
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    fails = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": any(j is not None and (i is None or j < i) and (other or "") == text for j, other, _ in docs),
        }
        fails.append((lang or "", i, {name for name, failed in tests.items() if failed}))
    out = {}
    for part in {p for p, *_ in fails}:
        rows = [(i, failed) for p, i, failed in fails if p == part]
        by_filter, steps = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                by_filter[name] += len(gone)
                all_failing = sum(name in failed for _, failed in rows)
                alone = sum(failed == {name} for _, failed in rows)
                lost = [sum(i in marked for i, _ in gone) for marked in (good, toxic)]
                steps.append(((part, "".join(order), step), (len(left), len(gone), all_failing - len(gone), alone, *lost), name))
        out |= {key: (*counts, by_filter[name]) for key, counts, name in steps}
    return out


def test_audit_equals_removing_rows_in_every_order(spark):
    varied = " ".join(f"w{i}" for i in range(120))
    repeated = "again and " * 80
    docs = [
        (1, varied, "en"), (2, varied, "en"), (3, varied, "de"), (BIG + 1, varied, None), (None, varied, "en"),
        (4, repeated, "en"), (5, repeated + "#", "en"), (6, "SHOUT " * 60, "de"), (7, None, "de"), (8, "", ""),
        (9, varied + " |", "en"), (9, varied + " |", "en"), (10, "ü " * 200 + "É", "fr"),
    ]
    labels = [(1, 1, 0), (2, 1, 0), (3, None, 1), (5, 0, 1), (9, 1, 1), (9, 0, 0), (99, 1, 1)]
    texts = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, failed string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = audit_filters(spark, texts, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == audited(docs, labels)
    assert audit_filters(spark, texts.limit(0), marks).count() == 0


def test_unions_of_sorted_lists():
    rng = np.random.default_rng(3)
    lists = [np.unique(rng.integers(0, 60, size=n)) for n in (0, 3, 40, 11)]
    assert union(lists[1], lists[2]).tolist() == sorted({*lists[1], *lists[2]})
    for chosen, together in union_sizes(lists):
        assert together.tolist() == sorted({x for bit, rows in enumerate(lists) if chosen >> bit & 1 for x in rows})


def coded(rows, parts=8, entries=16, rounds=6):
    """Codes by comparing every part with every entry."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(rows[0][1]) // parts
    whole = [[math.floor(4096 * x) for x in v] for _, v, _ in rows]
    split = [[v[p * width : (p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(x) for x in column[:entries]] for column in split]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for column, book in zip(split, books):
            members = defaultdict(list)
            for x in column:
                members[nearest(x, book)[1]].append(x)
            for i, of in members.items():
                book[i] = [sum(c) // len(of) for c in zip(*of)]
    found = [[nearest(column[k], book) for column, book in zip(split, books)] for k in range(len(rows))]
    of_label = Counter()
    for (_, _, label), parts_found in zip(rows, found):
        of_label[label] += sum(e for e, _ in parts_found)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{c:02x}" for _, c in f), sum(e for e, _ in f), of_label[label], digest) for (i, _, label), f in zip(rows, found))


@pytest.mark.parametrize("count,width", [(700, 32), (9, 16), (300, 8)])
def test_codes_equal_plain_k_means(spark, count, width):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(count, width)) * rng.choice([0.01, 0.3], size=(count, 1))).astype(np.float32)
    rows = [(BIG + i, v, None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors.tolist())]
    # Made-up unusable vectors, and one vector many times over.
    odd = [(1, None, 1), (2, [None] + [0.0] * (width - 1), 1), (3, [float("nan")] * width, 2), (4, [float("inf")] * width, 2), (5, [], 1)]
    rows += odd + [(2 * BIG + i, vectors[0].tolist(), 1) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    assert sorted(map(tuple, vector_codes(spark, table).collect())) == coded(rows)
    assert vector_codes(spark, table.limit(0)).count() == 0
    assert vector_codes(spark, table.where("vec_id < 6")).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array(list(itertools.product(range(256), repeat=2)))
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert steps.max() == 1


def test_best_path_equals_the_best_of_all_paths():
    rng = np.random.default_rng(5)
    for switch in (1.0, 3.0, 7.0) * 40:
        lengths = rng.integers(1, 7, size=4)
        scores, ends = -rng.integers(0, 7, size=(lengths.sum(), 3)).astype(float), np.cumsum(lengths)
        path = best_path(scores, ends, switch)
        for start, end in zip(ends - lengths, ends):
            value = lambda p: sum(scores[start + i, k] for i, k in enumerate(p)) - switch * sum(a != b for a, b in zip(p, p[1:]))
            assert value(path[start:end]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=end - start))))


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = identify_languages(spark, docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred <> 'und'")
    right, of = found.selectExpr("count_if(lang = lang_pred)", "count(1)").first()
    assert of > 2000 and right / of > 0.99


def test_spans_of_mixed_text_and_odd_rows(spark):
    english = "the weather was fine and the children went down to the river with their father "
    russian = "погода была хорошая и дети пошли к реке вместе со своим отцом "
    spanish = "el tiempo era bueno y los niños bajaron al río con su padre para jugar "
    docs = [(i, text * 3, lang) for i in range(40) for text, lang in ((english, "en"), (russian, "ru"), (spanish, "es"))]
    odd = [(BIG + 2, None, "en"), (None, "", None), (BIG + 1, "12 + 30 = 42", None), (BIG + 7, english + russian + spanish * 2, None), (BIG + 9, "ἐν ἀρχῇ", None)]
    table = spark.createDataFrame([(*d, 0.5) for d in docs + odd], "doc_id long, text string, lang string, score double")
    rows = {r.doc_id: r for r in identify_languages(spark, table).where(f"doc_id is null or doc_id > {BIG}").collect()}
    assert {i: r.lang_pred for i, r in rows.items() if i != BIG + 9} == {BIG + 2: "und", None: "und", BIG + 1: "und", BIG + 7: "es"}
    mixed = rows[BIG + 7]
    text = english + russian + spanish * 2
    assert [(s.lang, text[s.start : s.end]) for s in mixed.spans] == [("en", english.strip()), ("ru", russian.strip()), ("es", (spanish * 2).strip())]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in identify_languages(spark, table.drop("lang").selectExpr("*", "cast(null as string) lang")).collect()} == {"und"}
    assert identify_languages(spark, table.limit(0)).count() == 0


def test_very_long_text_is_labelled_whole(spark):
    words = "one more word of english text "
    docs = [(1, words * 200_000, "en"), (2, "ein deutsches wort und noch eines dazu " * 10, "de"), (5, words, "en"), (6, "und noch ein wort dazu", "de")]
    rows = identify_languages(spark, spark.createDataFrame(docs, "doc_id long, text string, lang string")).where("doc_id = 1").collect()
    assert [(r.lang_pred, [(s.start, s.end) for s in r.spans]) for r in rows] == [("en", [(0, len(words) * 200_000 - 1)])]
