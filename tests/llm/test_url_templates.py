"""Path templates against a tree built row by row in plain Python."""

import random
import re
from collections import defaultdict

from tickguard.llm.url_filter import UrlRule, url_filter


def grow(paths, labels, template="", level=0, min_z=3.0):
    """Template of each path, from ``paths`` (shape to set of paths) below one node."""
    found = {}
    branches = defaultdict(dict)
    for shape, members in paths.items():
        segments = [s for s in shape.split("/") if s]
        if len(segments) == level:
            found[shape] = template
        else:
            branches[segments[level]][shape] = members
    tally, sides = {}, defaultdict(list)
    for segment, shapes in branches.items():
        verdicts = [v for members in shapes.values() for p in members for v in labels[p]]
        lone = sum(map(len, shapes.values())) == 1 and "#" not in segment
        tally[segment] = sum(verdicts), len(verdicts), lone
        if verdicts and not lone:
            sides[2 * sum(verdicts) > len(verdicts)].append(segment)
    deeper = defaultdict(dict)
    for segment, shapes in branches.items():
        b, n, lone = tally[segment]
        step = "?" if lone else segment
        side = sides[2 * b > n] if n and not lone else []
        if len(side) > 1:
            share = (sum(tally[s][0] for s in side) + 0.5) / (sum(tally[s][1] for s in side) + 1)
            if abs(b / n - share) <= min_z * (share * (1 - share) / n) ** 0.5:
                step = "?blocked" if 2 * b > n else "?allowed"
        if len(shapes) == 1:
            (shape,) = shapes
            rest = [] if lone else [s for s in shape.split("/") if s][level + 1 :]
            found[shape] = "/".join([template, step, *rest])
        else:
            deeper[step].update(shapes)
    for step, shapes in deeper.items():
        found |= grow(shapes, labels, f"{template}/{step}", level + 1, min_z)
    return found


def test_templates_match_a_tree_built_by_hand(spark):
    rng = random.Random(5)
    names = ["de", "en", "fr", "shop", "tag", "a1", "b22", "news"]
    urls = [f"http://h{rng.randrange(3)}.com/" + "/".join(rng.choices(names, k=rng.randrange(6))) for _ in range(1500)]
    urls += [f"http://h0.com/{d}/{rng.randrange(400)}" for d in ("de", "en", "shop") for _ in range(200)]
    rules = (UrlRule("block", "com", "/de/"), UrlRule("block", "com", "/shop/1"), UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/tag/de"))
    rows = url_filter(spark, spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls)
    by_host = defaultdict(list)
    for r in rows:
        by_host[r.host].append(r)
    assert {r.verdict for r in rows if not r.rule} == {"allow", "block"}
    for members in by_host.values():
        shapes, labels, pure = defaultdict(set), defaultdict(list), defaultdict(list)
        for r in members:
            shapes[re.sub("[0-9]+", "#", r.path)].add(r.path)
            labels[r.path] += [r.verdict == "block"] if r.rule else []
        templates = grow(shapes, labels)
        for r in members:
            pure[templates[re.sub("[0-9]+", "#", r.path)]] += [r.verdict == "block"] if r.rule else []
        for r in members:
            assert r.template == templates[re.sub("[0-9]+", "#", r.path)]
            verdicts = pure[r.template]
            assert abs(r.purity - (sum(verdicts) + 5) / (len(verdicts) + 10)) < 1e-9
            assert r.rule or r.verdict == ("block" if r.purity > 0.8 else "allow")


def test_a_branch_without_labels_is_not_blocked_by_its_sibling(spark):
    urls = [f"http://x.com/{d}/{name}{i}" for d in ("de", "en") for i in range(100) for name in ("p", "q")]
    pages = spark.createDataFrame([(2**60 + i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter(spark, pages, (UrlRule("block", "com", "/de/"),))
    assert {(r.path[:4], r.verdict) for r in found.collect()} == {("/de/", "block"), ("/en/", "allow")}


def test_deep_paths_repeats_and_empty_tables(spark):
    deep = "http://x.com" + "/a" * 400
    pages = spark.createDataFrame([(1, deep), (1, deep), (None, deep + "/b?q"), (2, None)], "page_id long, url string").where("page_id is not null")
    found = url_filter(spark, pages, ()).collect()
    assert sorted((r.page_id, r.template) for r in found) == [(1, "/?"), (1, "/?"), (2, "")]
    assert url_filter(spark, pages.where("page_id > 5"), ()).count() == 0
