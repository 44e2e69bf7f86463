"""Dropping shared lines against a plain version. All texts are made up for the tests."""

import collections

from taskscope.llm.lines import LineRuns, without_shared_lines

SPACES = " \t\n\x0b\f\r"
NOTICE = "This site uses cookies to remember you, see our policy."


def plain(rows, least_docs, least_length):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))

    docs = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_length or len(docs[key(x)]) < least_docs
                or i == max(docs[key(x)], key=lambda d: (d is not None, d or 0))]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_shared_lines_match_a_plain_version_for_any_batches(spark):
    texts = [None, "", "\n\n", NOTICE, f"a\n {NOTICE.upper()}\t\nb\n{NOTICE}", f"{NOTICE}\n{NOTICE}\n", "É" * 45, "é" * 45,
             "x" * 39, "x" * 40, "x" * 40 + "\r", f"long {'word ' * 3000}", f"\n{NOTICE}"]
    rows = [(i, text) for i, text in enumerate(texts * 3)] + [(3, NOTICE), (3, "other text of row three"), (None, NOTICE)]
    want = sorted(plain(rows, 5, 40), key=repr)
    for size in (len(rows), 12, 5):
        batches = [rows[at:at + size] for at in range(0, len(rows), size)]
        if size < len(rows):  # a document that is split over batches counts in each
            batches[0] += [r for b in batches[1:] for r in b if r[0] == 3]
            batches = [batches[0]] + [[r for r in b if r[0] != 3] for b in batches[1:]]
        frames = [spark.createDataFrame([(*r, 1) for r in b], "id long, text string, docs int") for b in batches]
        got = sorted([tuple(r) for r in without_shared_lines(frames).collect()], key=repr)
        assert got == want


def test_runs_merge_level_by_level_and_leave_no_tables(spark):
    before = {t.name for t in spark.catalog.listTables()}
    runs = LineRuns(spark, least_length=1)
    for i in range(7):
        runs.add(spark.createDataFrame([(i, "same\nsame"), (i + 100, f"own {i}")], "id long, text string"))
    assert [level is not None for level in runs.levels] == [True, True, True]
    assert sorted((r.docs, r.last_id) for r in runs.counts().collect()) == sorted([(7, 6)] + [(1, i + 100) for i in range(7)])
    runs.drop()
    assert {t.name for t in spark.catalog.listTables()} == before


def test_no_rows(spark):
    assert without_shared_lines([spark.createDataFrame([], "id long, text string")]).count() == 0
