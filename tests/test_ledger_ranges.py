"""Long CSV parts read in byte ranges give the rows and line numbers of a whole read."""

import io
import os
import random

import pandas as pd

from shopflow.sources import ledger
from shopflow.sources.ledger import list_csv_parts, parse_parts, read_lines
from shopflow.streaming.ledger import ingest_new_parts


def in_ranges(data, size):
    """Records of the text by the steps that tasks take, in ranges of ``size`` bytes."""
    ranges = [(b, min(b + size, len(data))) for b in range(0, len(data), size)]
    surveys = [(*ledger._survey(ledger._lines_from(io.BytesIO(data), *r, block=3)),) for r in ranges]
    frame = pd.DataFrame([("f", "u", *r, n, *left[0], *left[1]) for r, (n, left) in zip(ranges, surveys)],
                         columns=ledger._SURVEY_COLUMNS)
    return [record for r in ledger._enter_ranges(frame.sample(frac=1, random_state=1)).itertuples()
            for record in ledger._records(ledger._lines_from(io.BytesIO(data), r.begin, r.end, block=5),
                                          r.lines_before, r.is_open, r.unclosed)]


def whole(data):
    return list(ledger._records(ledger._lines_from(io.BytesIO(data), 0, len(data)), 0, False, 0))


def test_any_range_size_gives_the_same_records():
    rng = random.Random(1)
    texts = ['a,b\n1,"x\ny"\n2,z\n', 'a\n"never closed\n1,"2"\n3\n', '\n\n"\n\n"', '"a""\n""b"\r\nc\r\n', "one line"]
    texts += ["".join(rng.choices('ab,"\n\r', weights=[3, 1, 3, 3, 3, 1], k=rng.randrange(1, 60))) for _ in range(400)]
    for text in texts:
        data = text.encode()
        for size in (1, 2, 7, 20, 100):
            assert in_ranges(data, size) == whole(data), (text, size)


def test_records_join_the_lines_of_a_quoted_field():
    assert whole(b'a,b\n1,"x\ny"\n2,z') == [(1, b"a,b"), (2, b'1,"x\ny"'), (4, b"2,z")]
    assert whole(b'a\n"open\nb') == [(1, b"a"), (2, b'"open'), (3, b"b")]


def test_a_long_part_is_spread_over_tasks(spark, tmp_dir):
    rows = [f'{i},"note {i}\nsecond line, of {i}",{i % 7}' if i % 3 == 0 else f"{i},plain,{i % 7}" for i in range(3000)]
    with open(os.path.join(tmp_dir, "long.csv"), "w") as out:
        out.write("\n".join(["id,note,day", *rows]))
    with open(os.path.join(tmp_dir, "short.csv"), "w") as out:
        out.write("id,note,day\n1,x,2\n")
    parts = list_csv_parts(spark, tmp_dir)
    want = sorted(map(tuple, read_lines(parts).collect()))
    got = read_lines(parts, range_bytes=5000)
    assert sorted(map(tuple, got.collect())) == want and len(want) == 3003
    busy = got.where("file_path like '%long.csv'").selectExpr("spark_partition_id() as task").distinct().count()
    assert busy == got.rdd.getNumPartitions()
    assert parse_parts(spark, parts).strings.count() == 3001


def test_lines_are_parsed_once_and_small_parts_share_a_commit(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "parts")
    os.mkdir(folder)
    for i in range(20):
        with open(os.path.join(folder, f"p{i}.csv"), "w") as out:
            out.write(f"txn_id,category,unit_price\n{i},a,1.5\n")
    plan = parse_parts(spark, list_csv_parts(spark, folder)).strings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1
    assert ingest_new_parts(spark, folder, os.path.join(tmp_dir, "state")) == 1
