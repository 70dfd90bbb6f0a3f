"""Readers of text and dump files."""

from __future__ import annotations

import gzip

import pytest

from tagatlas.sources.files import read_lines
from tagatlas.sources.photos import read_photo_quarantine, read_photos
from tagatlas.sources.tables import PHOTO_FIELDS


def test_compressed_files_gain_no_mark(spark, tmp_path):
    # Compressed sizes close to the size of the text, on both sides.
    texts = {n: "".join(chr(97 + (i * i + n) % 23) for i in range(n)) for n in range(60, 90)}
    for n, text in texts.items():
        (tmp_path / f"{n}.txt.gz").write_bytes(gzip.compress(text.encode()))
    assert sorted(r["line"] for r in read_lines(spark, str(tmp_path)).collect()) == sorted(texts.values())


def test_read_photos(spark, tmp_path):
    full = [f"v{i}" for i in range(23)]
    full[10], full[11] = "1.5", " -2"
    lines = ["\t".join(full), "\t".join([*full[:12], ""]) + " , ", "", "\t".join(full[:11]), "\t".join([*full[:11], "inf", *full[12:]])]
    (tmp_path / "dump").write_text("\n".join(lines))
    first, second = read_photos(spark, str(tmp_path)).orderBy("line_no").collect()
    assert first.asDict() == {"path": "dump", "line_no": 1, **dict(zip(PHOTO_FIELDS, full, strict=True))}
    assert (second["line_no"], second["latitude"], second["accuracy"]) == (2, " -2", None)
    bad = read_photo_quarantine(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in bad] == [("dump", 3, "short", ""), ("dump", 4, "short", lines[3]), ("dump", 5, "bad_coordinate", lines[4])]
    with pytest.raises(Exception, match="unusable dump line"):
        read_photos(spark, str(tmp_path), on_error="fail").collect()
