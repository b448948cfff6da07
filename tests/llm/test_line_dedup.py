import string
from collections import defaultdict

from shopflow.llm.line_dedup import dedupe_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NOTICE = "All rights reserved, see the notice below for terms"


def plain(rows, min_chars=40, min_docs=5):
    """The same rule by dictionaries: doc_id and text in, kept text and counts out."""
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def by_text(rows):
    return sorted(rows, key=repr)


def test_matches_plain_rule_on_odd_rows(spark):
    rows = [(i, f"Own line {i}\n{NOTICE}\nend") for i in range(4)]
    rows += [(4, f"\t{NOTICE.upper()} \r\n\n{NOTICE}"), (4, f"another text, same id\n{NOTICE}"), (4, f"x\n{NOTICE}")]
    rows += [(None, NOTICE), (7, None), (8, ""), (9, "\n\n"), (3, f"Own line 3\n{NOTICE}\nend")]
    wide = "ÄÖÜ" * 13
    rows += [(20 + i, f"{wide}\n{wide}é\n{wide.lower()}é") for i in range(6)]
    rows += [(40, "\n".join([NOTICE] * 3000 + ["last"]))]
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "doc_id long, text string, n_lines int, line string")
    got = dedupe_lines(docs)
    assert set(docs.columns) < set(got.columns)
    assert by_text(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == by_text(plain(rows))


def test_empty_table(spark):
    assert dedupe_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
