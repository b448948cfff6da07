"""The ledger that takes in parts as they arrive, against a plain run over all of them."""

import os
import random
from collections import Counter
from statistics import median

import pytest

from shopflow.streaming.part_merge import merge_new_parts, merged, part_figures

HEADERS = ["Txn_ID,Category,Unit_Price,Quantity,Payment_Method", "category,txn_id,qty,unit_price"]


def plain(parts):
    """Figures after each part, from lists of (txn, category, price, quantity, payment)."""
    ledger, out = set(), {}
    for name, rows in parts:
        new = set(rows) - ledger
        ledger |= new
        columns = list(zip(*ledger)) or [()] * 5
        numbers = [[v for v in columns[i] if v is not None] for i in (2, 3)]
        tops = [Counter(v for v in columns[i] if v is not None) for i in (1, 4)]
        out[name] = (len(new), len(rows) - len(new), len(ledger), *[median(n) if n else None for n in numbers],
                     *[min(c, key=lambda v: (-c[v], v.encode())) if c else "Unspecified" for c in tops])
    return out


def write_part(folder, name, rows, kind, stamp):
    def text(v, digits=0):
        return "" if v is None else f"{v:.{digits}f}" if isinstance(v, float) else str(v)

    lines = [HEADERS[kind]]
    for txn, category, price, quantity, payment in rows:
        shown = [text(txn), text(category), text(price, 2 if kind else 1), text(quantity), text(payment)]
        lines.append(",".join(shown if kind == 0 else [shown[1], shown[0], shown[3], shown[2]]))
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("files_per_commit", [2, 128])
def test_figures_equal_a_full_run_after_every_part(spark, tmp_dir, files_per_commit):
    rng = random.Random(3)
    folder, state, parts = os.path.join(tmp_dir, "parts"), os.path.join(tmp_dir, "state"), []
    os.mkdir(folder)
    for i in range(7):
        kind = i % 2
        rows = [(rng.randrange(40), rng.choice(["Ä", "b", "B", None]), rng.choice([None, 1.5, 2.0, 10.0, 99.5]),
                 rng.choice([None, 1.0, 2.0, 7.0]), None if kind else rng.choice(["card", "cash", None]))
                for _ in range(0 if i == 0 else 60)]
        parts.append((f"part{9 - i}.csv", rows))
        write_part(folder, *parts[-1], kind, 1000 + i)
        if i == 3:
            merge_new_parts(spark, folder, state, files_per_commit)
    with open(os.path.join(folder, "wide.csv"), "w") as out:
        out.write("Txn_ID\n1,2\n")
    assert merge_new_parts(spark, folder, state, files_per_commit) > 0
    assert merge_new_parts(spark, folder, state, files_per_commit) == 0
    got = {r.file_path.split("/")[1]: tuple(r)[1:] for r in part_figures(spark, state).collect()}
    assert got == plain(parts)
    assert merged(spark, state, "rows").count() == got["part3.csv"][2]
