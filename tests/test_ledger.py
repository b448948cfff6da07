"""Ledger jobs on a small folder of awkward CSV parts, against a plain-Python reading of the same files."""

import csv
import os
import statistics

import pytest

from shopflow.plans import ledger
from shopflow.sources.ledger import MISSING_TOKENS, list_csv_parts, parse_parts, scan_ledger
from shopflow.streaming.ledger import ingest_new_parts, ingested_rows, rejected_parts

# Made-up ledger parts for the test: mixed header spellings and orders, quoted commas,
# doubled quotes, missing-value tokens, blank lines, a short row and exact repeats.
PARTS = {
    "p1.csv": "Txn_ID,Category,Unit_Price,Quantity,Note\n"
              "1,Home,10.5,2,\"gift, wrapped\"\n"
              "2,NA,20,N/A,\"say \"\"hi\"\"\"\n"
              "\n"
              "3,Toys,,1,\n"
              "1,Home,10.5,2,\"gift, wrapped\"\n"
              "4,Home\n",
    "_p0.csv": "quantity,txn_id,unit_price,category,qty\n"
               "5,10,7.25,Toys,3\n"
               "null,11,n/a,,None\n",
    "p2.csv": "TXN_ID,CATEGORY,UNIT_PRICE,QUANTITY,Note\n"
              "20,home,1,1,x\n"
              "21,Home,3,4,\n",
    "header_only.csv": "Txn_ID,Category,Unit_Price,Quantity,Note\n",
    "empty.csv": "",
    "wide.csv": "Txn_ID,Category\n1,a,extra\n",
    "ignored.CSV": "Txn_ID\n99\n",
    "notes.txt": "not a part\n",
}


def write_folder(root):
    folder = os.path.join(root, "parts")
    os.makedirs(os.path.join(folder, "y=1"))
    for name, text in PARTS.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    with open(os.path.join(folder, "y=1", "nested.csv"), "w") as fh:
        fh.write("Txn_ID\n98\n")
    return folder


def brute_force(folder):
    """Plain-Python consolidation: intake, columns, typed rows in file and line order."""
    names = sorted((n for n in os.listdir(folder) if n.endswith(".csv")
                    and os.path.isfile(os.path.join(folder, n))), key=lambda n: n.encode())
    intake, rows, order, spelling = {}, [], [], {}
    for n in names:
        text = open(os.path.join(folder, n), encoding="utf-8").read()
        lines = text.split("\n")
        numbered = [(i + 1, ln) for i, ln in enumerate(lines) if ln.strip()]
        if not numbered:
            intake[n] = ("rejected", "empty", None)
            continue
        header = next(csv.reader([numbered[0][1]]))
        data = [(no, next(csv.reader([ln]))) for no, ln in numbered[1:]]
        if any(len(f) > len(header) for _, f in data):
            intake[n] = ("rejected", "extra_fields", None)
            continue
        intake[n] = ("accepted", None, len(data))
        keys = [h.lower() for h in header]
        for h, k in zip(header, keys):
            if k not in spelling:
                spelling[k] = h
                order.append(k)
        for no, f in data:
            rec = {k: (f[i] if i < len(f) else None) for i, k in enumerate(keys)}
            rows.append((n, no, {k: (None if v is None or v in MISSING_TOKENS else v) for k, v in rec.items()}))
    types = {}
    for k in order:
        vals = [r[2].get(k) for r in rows if r[2].get(k) is not None]
        if not vals:
            types[k] = "double"
        elif all(v.lstrip("+-").isdigit() for v in vals):
            types[k] = "bigint"
        else:
            try:
                [float(v) for v in vals]
                types[k] = "double"
            except ValueError:
                types[k] = "string"

    def conv(v, t):
        if v is None:
            return None
        return int(v) if t == "bigint" else float(v) if t == "double" else v
    typed = [(n, no, tuple(conv(r.get(k), types[k]) for k in order)) for n, no, r in rows]
    return intake, order, spelling, types, typed


@pytest.fixture(scope="module")
def folder():
    import tempfile
    return write_folder(tempfile.mkdtemp(prefix="ledger-case-"))


def test_intake_lists_only_direct_csv_parts(spark, folder):
    intake, *_ = brute_force(folder)
    got = {r["file_path"].split("/", 1)[1]: (r["status"], r["reason"], r["data_rows"])
           for r in ledger.ledger_file_intake(spark, folder).collect()}
    assert got == intake
    assert all(r["file_path"].startswith("parts/") for r in ledger.ledger_file_intake(spark, folder).collect())


def test_no_readable_part_is_an_error(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "bad"))
    open(os.path.join(tmp_dir, "bad", "e.csv"), "w").close()
    with pytest.raises(ValueError):
        scan_ledger(spark, os.path.join(tmp_dir, "bad"))


def test_consolidated_rows_types_and_order(spark, folder):
    _, order, spelling, types, typed = brute_force(folder)
    scan = scan_ledger(spark, folder)
    assert scan.columns == [spelling[k] for k in order]
    assert {c.lower(): t for c, t in scan.types.items()} == types
    got = [(r["_file"].split("/", 1)[1], r["_line"], tuple(r[c] for c in scan.columns))
           for r in scan.rows.orderBy("_file", "_line").collect()]
    assert got == typed


def test_shape_head_tail_and_duplicates(spark, folder):
    _, order, _, _, typed = brute_force(folder)
    shape = ledger.ledger_shape(spark, folder).first()
    assert (shape["row_count"], shape["column_count"]) == (len(typed), len(order))
    edges = [(r["edge"], r["n"], r["file_path"].split("/", 1)[1], r["line_no"])
             for r in ledger.ledger_head_tail(spark, folder).orderBy("edge", "n").collect()]
    want = [("head", i + 1, f, no) for i, (f, no, _) in enumerate(typed[:3])]
    want += [("tail", i + 1, f, no) for i, (f, no, _) in enumerate(typed[-3:])]
    assert edges == want
    dup = ledger.ledger_duplicate_count(spark, folder).first()
    distinct = len({t for _, _, t in typed})
    assert (dup["rows_before"], dup["rows_after"], dup["removed"]) == (len(typed), distinct, len(typed) - distinct)


def test_cleaning_fills_from_distinct_rows_and_derives_total(spark, folder):
    _, order, _, types, typed = brute_force(folder)
    firsts = {}
    for f, no, t in typed:
        firsts.setdefault(t, (f, no))
    distinct = sorted(firsts, key=lambda t: firsts[t])
    fills = {}
    for i, k in enumerate(order):
        col = [t[i] for t in distinct]
        if None not in col:
            continue
        vals = [v for v in col if v is not None]
        if types[k] in ("bigint", "double"):
            fills[k] = statistics.median(vals) if vals else None
        else:
            counts = {}
            for v in vals:
                counts[v] = counts.get(v, 0) + 1
            fills[k] = min(v for v in counts if counts[v] == max(counts.values())) if vals else "Unspecified"
    report = {r["column_name"]: r for r in ledger.ledger_imputation_report(spark, folder).collect()}
    assert set(report) == set(fills)
    for k, v in fills.items():
        assert report[k]["method"] == ("median" if types[k] != "string" else "mode")
        if v is None:
            assert report[k]["fill_value"] is None and report[k]["nulls_filled"] == 0
        elif types[k] == "string":
            assert report[k]["fill_value"] == v
        else:
            assert float(report[k]["fill_value"]) == pytest.approx(v)
    cleaned = ledger.ledger_clean_export(spark, folder).collect()
    assert len(cleaned) == len(distinct)
    for r in cleaned:
        assert r["quantity"] == int(r["quantity"])
        assert r["total_amount"] == pytest.approx(r["unit_price"] * r["quantity"])
    remaining = {r["column_name"]: r["nulls"] for r in ledger.ledger_remaining_nulls(spark, folder).collect()}
    assert remaining["*"] == sum(v for k, v in remaining.items() if k != "*")
    assert remaining["category"] == 0


def test_export_round_trip(spark, folder, tmp_dir):
    out = os.path.join(tmp_dir, "cleaned")
    cleaned = ledger.ledger_clean_export(spark, folder, out)
    expected = sorted(tuple("" if v is None else str(v) for v in r) for r in cleaned.collect())
    back = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".csv"):
            with open(os.path.join(out, name), newline="", encoding="utf-8") as fh:
                reader = csv.reader(fh)
                header = next(reader)
                assert header == cleaned.columns
                back += [tuple(r) for r in reader]

    def norm(row):
        out_row = []
        for v in row:
            try:
                out_row.append(round(float(v), 6))
            except ValueError:
                out_row.append(v)
        return tuple(out_row)
    assert sorted(map(norm, back)) == sorted(map(norm, expected))


def test_high_value_rows_and_category_totals(spark, folder):
    cleaned = ledger.ledger_clean_export(spark, folder).collect()
    totals = [r["total_amount"] for r in cleaned if r["total_amount"] is not None]
    med = statistics.median(totals)
    high = ledger.ledger_high_value_rows(spark, folder).collect()
    assert sorted(r["total_amount"] for r in high) == sorted(t for t in totals if t > med)
    assert all(r["threshold"] == med for r in high)
    cats = {r["category"]: (r["row_count"], r["units"]) for r in ledger.ledger_category_totals(spark, folder).collect()}
    want = {}
    for r in cleaned:
        n, u = want.get(r["category"], (0, 0))
        want[r["category"]] = (n + 1, u + r["quantity"])
    assert cats == want


def test_audit_matrix_counts_before_cleaning(spark, folder):
    _, order, spelling, types, typed = brute_force(folder)
    got = {r["column_name"]: (r["data_type"], r["populated"], r["nulls"])
           for r in ledger.ledger_audit_matrix(spark, folder).collect()}
    for i, k in enumerate(order):
        pop = sum(1 for _, _, t in typed if t[i] is not None)
        assert got[spelling[k]] == (types[k], pop, len(typed) - pop)


def test_stream_ingest_resumes_without_loss_or_repeats(spark, folder, tmp_dir):
    state = os.path.join(tmp_dir, "ingest")
    assert ingest_new_parts(spark, folder, state, files_per_commit=2, max_commits=1) == 1
    ingest_new_parts(spark, folder, state, files_per_commit=2)
    assert ingest_new_parts(spark, folder, state) == 0
    rows = ingested_rows(spark, state).collect()
    keys = [(r["file_path"], r["line_no"]) for r in rows]
    assert len(keys) == len(set(keys))
    _, _, _, _, typed = brute_force(folder)
    assert sorted((f.split("/", 1)[1], n) for f, n in keys) == sorted((f, n) for f, n, _ in typed)
    qty = {r["txn_id"]: r["quantity"] for r in rows if r["file_path"].endswith("_p0.csv")}
    assert qty == {"10": "5", "11": None}
    assert {r["reason"] for r in rejected_parts(spark, state).collect()} == {"empty", "extra_fields"}


def test_distinct_estimates_match_plain_counts(spark, folder):
    _, order, spelling, _, typed = brute_force(folder)
    got = {r["column_name"]: r["distinct_est"] for r in ledger.approx_ledger_distinct_values(spark, folder).collect()}
    for i, k in enumerate(order):
        exact = len({t[i] for _, _, t in typed if t[i] is not None})
        assert abs(got[spelling[k]] - exact) <= 0.05 * exact


def test_category_variants_group_spellings(spark, folder):
    cleaned = ledger.ledger_clean_export(spark, folder).collect()
    counts = {}
    for r in cleaned:
        counts[r["category"]] = counts.get(r["category"], 0) + 1
    folded = {}
    for c in counts:
        folded.setdefault(c.strip().lower(), []).append(c)
    want = sorted((f, c, counts[c]) for f, cs in folded.items() if len(cs) > 1 for c in cs)
    got = sorted(tuple(r) for r in ledger.ledger_category_variants(spark, folder).collect())
    assert got == want and want


def test_invalid_utf8_part_is_rejected_whole(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "parts")
    os.makedirs(folder)
    with open(os.path.join(folder, "good.csv"), "w") as fh:
        fh.write("Txn_ID,Unit_Price\n1,2.5\n")
    # Deliberately corrupted bytes, made up for the test.
    with open(os.path.join(folder, "bad.csv"), "wb") as fh:
        fh.write(b"Txn_ID,Unit_Price\n2,\xff\xfe9\n")
    got = {r["file_path"]: (r["status"], r["reason"]) for r in ledger.ledger_file_intake(spark, folder).collect()}
    assert got == {"parts/good.csv": ("accepted", None), "parts/bad.csv": ("rejected", "invalid_utf8")}
    assert [r["txn_id"] for r in ledger.ledger_clean_export(spark, folder).collect()] == [1]


def test_head_and_tail_never_repeat_a_row(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "small")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("Txn_ID,Unit_Price\n1,1.0\n2,2.0\n\n3,3.0\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("Txn_ID,Unit_Price\n4,4.0\n")
    got = [(r["edge"], r["n"], r["txn_id"], r["line_no"])
           for r in ledger.ledger_head_tail(spark, folder).orderBy("edge", "n").collect()]
    assert got == [("head", 1, 1, 2), ("head", 2, 2, 3), ("head", 3, 3, 5), ("tail", 1, 4, 2)]


def test_long_fields_line_ends_in_quotes_and_repeated_names(spark, tmp_dir):
    parts = os.path.join(tmp_dir, "odd_parts")
    os.makedirs(parts)
    note = 'said ""yes"", then\n\nleft ' * 4000  # made up for the test
    with open(os.path.join(parts, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(f'Txn_ID,Note,note,Unit.Price\n1,"{note}",5" pipe,2.5\nT2,x,"",3\n3,"never closed,y,4\n')
    scan = scan_ledger(spark, parts)
    assert scan.columns == ["Txn_ID", "Note", "note_1", "Unit.Price"]
    rows = [tuple(r) for r in scan.rows.orderBy("_line").collect()]
    assert rows[0][1:] == (2, "1", note.replace('""', '"'), '5" pipe', 2.5)
    assert rows[1][1:] == (3 + note.count("\n"), "T2", "x", None, 3.0) and len(rows) == 3
    profile = {r.column_name: r.nulls for r in ledger.ledger_audit_matrix(spark, parts).collect()}
    assert profile["Txn_ID"] == 0 and set(profile) == set(scan.columns)
    assert [r.txn_id for r in ledger.ledger_head_tail(spark, parts, 1).collect()] == [1, 3]


def test_plain_and_quoted_lines_align_alike_with_one_function_for_all_columns(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "parts")
    os.mkdir(folder)
    names = [f"c{i}" for i in range(12)]
    rows = [[" a ", "", "NA", "1"] + ["x"] * 8, ["short"]]
    for part, quote in (("plain.csv", ""), ("quoted.csv", '"')):
        with open(os.path.join(folder, part), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join([",".join(names)] + [",".join(f"{quote}{v}{quote}" for v in row) for row in rows]))
    strings = parse_parts(spark, list_csv_parts(spark, folder)).strings
    got = {(r._file.split("/")[1], r._line): tuple(r)[2:] for r in strings.collect()}
    assert got["plain.csv", 2] == got["quoted.csv", 2] == (" a ", None, None, "1") + ("x",) * 8
    assert got["plain.csv", 3] == got["quoted.csv", 3] == ("short",) + (None,) * 11
    # Generated code that grows with the columns is at some point no longer compiled by the JVM.
    assert strings._jdf.queryExecution().optimizedPlan().toString().count("#N/A") <= 1
