"""Tests for WARC I/O and replica fixity audits. All corruption here is synthetic."""

import gzip
import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from modelyard.llm.fixity import MerkleTrees, audit_replicas
from modelyard.llm.jobs import archive_findings
from modelyard.llm.warc import format_record, read_records, write_warc
from tests.helpers import mounted, records, to_sorted_tuples

DATE = "2025-01-01T00:00:00Z"


def make_record(record_id, compressed=True):
    record = format_record(
        record_id,
        f"https://example.org/{record_id}",
        random.Random(record_id).randbytes(300),
        DATE,
    )
    return zlib.compress(record, wbits=31) if compressed else record


def flipped(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def write_replicas(root, replicas):
    for replica, files in replicas.items():
        (root / replica).mkdir(parents=True)
        for file_name, file_records in files.items():
            (root / replica / file_name).write_bytes(b"".join(file_records))
    return {replica: str(root / replica) for replica in replicas}


def test_warc_round_trip_with_edge_case_pages(spark, tmp_path):
    rows = [
        (1, None, None),
        (None, "https://example.org/é\r\nX: y", ""),
        (3, "u", "é" * 500_000),
    ]
    rows += [(4, "v", "WARC/1.1\r\n\r\n")] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumn("file", lit(1))
    archive_dir = tmp_path / "an archive"
    index = records(write_warc(pages_df, str(archive_dir), DATE), "file", "offset")
    for entry, (_, _, html) in zip(index, rows, strict=True):
        record_bytes = (archive_dir / entry["file"]).read_bytes()[entry["offset"] :][
            : entry["length"]
        ]
        assert (
            gzip.decompress(record_bytes).split(b"\r\n\r\n", 1)[1]
            == (html or "").encode() + b"\r\n\r\n"
        )
    records_df = read_records(spark, {"a": str(archive_dir)}).select(
        "file", "offset", "length", "intact"
    )
    assert to_sorted_tuples(records_df, "file", "offset") == [
        (e["file"], e["offset"], e["length"], True) for e in index
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir), DATE)


def test_audit_locates_every_corruption_type(spark, tmp_path):
    gzipped = [make_record(n) for n in range(6)]
    uncompressed = [make_record(n, False) for n in range(6)]
    intact_files = {
        f"{name}.warc.gz": gzipped for name in ("bit", "cut", "empty", "head", "swap")
    }
    intact_files |= {"lost.warc.gz": gzipped[:1], "plain.warc": uncompressed}
    corrupt_files = {
        "bit.warc.gz": [*gzipped[:2], flipped(gzipped[2], 400), *gzipped[3:]],
        "cut.warc.gz": [*gzipped[:5], gzipped[5][:50]],
        "empty.warc.gz": [],
        "head.warc.gz": [flipped(gzipped[0], 0), *gzipped[1:]],
        "swap.warc.gz": [*gzipped[:5], make_record(99)],
        "plain.warc": [
            uncompressed[0],
            flipped(uncompressed[1], 400),
            *uncompressed[2:],
        ],
    }
    findings = records(
        audit_replicas(
            spark,
            write_replicas(
                tmp_path, {"a": intact_files, "b": corrupt_files, "c": intact_files}
            ),
        )
    )

    def get_offset(file_records, index):
        return len(b"".join(file_records[:index]))

    assert {
        (row["file"], row["offset"], row["verdict"])
        for row in findings
        if row["held_by"] == ["b"]
    } == {
        ("bit.warc.gz", get_offset(gzipped, 2), "damaged"),
        ("cut.warc.gz", get_offset(gzipped, 5), "damaged"),
        ("empty.warc.gz", 0, "damaged"),
        ("head.warc.gz", 0, "damaged"),
        ("swap.warc.gz", get_offset(gzipped, 5), "outvoted"),
        ("plain.warc", get_offset(uncompressed, 1), "damaged"),
    }
    intact_rows = [row for row in findings if row["held_by"] != ["b"]]
    assert all(
        (row["verdict"], row["lacking"]) == ("sound", ["b"]) for row in intact_rows
    )
    repairs = sorted(
        (row["file"].split(".")[0], int(row["url"][-1])) for row in intact_rows
    )
    empty_file_repairs = [("empty", record_id) for record_id in range(6)]
    assert repairs == [
        ("bit", 2),
        ("cut", 5),
        *empty_file_repairs,
        ("head", 0),
        ("lost", 0),
        ("plain", 1),
        ("swap", 5),
    ]


def test_job_matches_brute_force_including_corruption_shared_by_all_replicas(
    spark, tmp_path
):
    rng = random.Random(3)
    replicas = defaultdict(dict)
    replicas_by_record = defaultdict(list)
    for replica in "abc":
        for file_name in ("day 1.warc.gz", "_hidden.warc.gz", "plain.warc"):
            file_records = replicas[replica][file_name] = []
            for record_id in range(30):
                is_corrupt = record_id == 20 or (
                    record_id % 2 == 0 and rng.random() < 0.15
                )
                content = make_record(record_id, file_name.endswith(".gz"))
                content = flipped(content, 400) if is_corrupt else content
                record_key = (
                    file_name,
                    sum(map(len, file_records)),
                    hashlib.sha256(content).hexdigest(),
                    is_corrupt,
                )
                replicas_by_record[record_key].append(replica)
                file_records.append(content)
    write_replicas(tmp_path / "archives", replicas)
    actual = {
        (row.file, row.offset, row.sha256, row.verdict == "damaged"): row.held_by
        for row in archive_findings(spark, mounted(spark, tmp_path)).collect()
    }
    assert actual == {
        record_key: held_by
        for record_key, held_by in replicas_by_record.items()
        if record_key[3] or len(held_by) < 3
    }


def test_single_corrupt_record_causes_one_mismatch_per_merkle_level(spark, tmp_path):
    gzipped = [make_record(n) for n in range(100)]
    intact_files = {f"{n}.warc.gz": gzipped for n in range(2)}
    corrupt_files = intact_files | {
        "1.warc.gz": [*gzipped[:70], flipped(gzipped[70], 400), *gzipped[71:]]
    }
    replicas = write_replicas(
        tmp_path, {"a": intact_files, "b": corrupt_files, "c": intact_files}
    )
    MerkleTrees.build(
        spark, replicas, str(tmp_path / "trees"), span_bytes=2048, spans_per_section=4
    )
    trees = MerkleTrees.load(spark, str(tmp_path / "trees"))
    roots = trees.roots()
    assert roots["a"] == roots["c"] != roots["b"]
    assert [level.count() for level in trees.mismatches()] == [1] * 6
    matching_trees = MerkleTrees(
        ["a", "c"], [level.filter("replica != 'b'") for level in trees.levels]
    )
    assert matching_trees.mismatches() == [] and matching_trees.findings().count() == 0


def test_empty_archives_have_no_findings(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    replicas = {name: str(tmp_path / name) for name in "ab"}
    assert [
        write_warc(pages_df, replica_dir, DATE).count()
        for replica_dir in replicas.values()
    ] == [0, 0]
    assert audit_replicas(spark, replicas).count() == 0
