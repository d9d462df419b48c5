"""Reading Windows-1252 text files with line numbers per file."""

from __future__ import annotations

import os

from tessera.session import local_path, new_work_dir
from tessera.sources.text_files import scan_lines


def test_scan_numbers_lines_across_splits(spark):
    folder = local_path(new_work_dir(spark, "test-scan"))
    os.makedirs(folder)
    # Invented record files: umlauts, the terminator character, empty lines,
    # trailing blanks, CRLF line ends.
    files = {
        "a.txt": ["Größe ÄÖÜ ß", "", "Ÿ€ end  ", *[f"line {i:05d}" for i in range(300)]],
        "b.txt": ["only one line"],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write("".join(x + "\r\n" for x in lines).encode("cp1252"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = {(r.file_name, r.line_no, r.line) for r in scan_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    exp = {(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)}
    assert got == exp
