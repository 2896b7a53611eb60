"""Review files, gzip and plain, read as raw lines; the lines are made up for the test."""

import gzip

from shelfwise.sources import review_lines as RL


def test_lines_of_gzip_and_plain_files_count_once(spark, tmp_path):
    good = ['{"reviewerID": "r%d", "asin": "b", "overall": 4.0, "unixReviewTime": 1}' % i for i in range(5)]
    (tmp_path / "a.json.gz").write_bytes(gzip.compress("\n".join([*good[:3], "not json", ""]).encode()))
    (tmp_path / "b.json").write_text("\n".join([*good[2:], " " + good[0] + "\t"]))
    lines = RL.read_line_files(spark, str(tmp_path))
    assert lines.columns == RL.REVIEW_LINES_SCHEMA.names
    assert lines.select("offset").distinct().count() == lines.count() == 8
    reviews, rejected = RL.ingest(lines)
    assert sorted(r.reviewerID for r in reviews.collect()) == [f"r{i}" for i in range(5)]
    assert [r.reason for r in rejected.collect()] == ["not_json"]
