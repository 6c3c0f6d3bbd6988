"""Loading of CSV files, each once, whatever its header looks like."""

from __future__ import annotations

import os

from loadcurve.plans.delivered_files import load_csv_files, quarantined_rows


def write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write(text)


def test_files_load_once(spark, scratch_dir):
    folder, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "store")
    os.mkdir(folder)
    # Made-up deliveries: padded and reordered headers, odd ids, a bad instant, a file without rows.
    write(folder, "a.csv", ' id , horodate,valeur\n"x,""1""\n",2024-01-01T00:00:00Z,5\n"",2024-01-01T00:00:00Z,6\n')
    write(folder, "b.csv", "valeur, horodate , id\n7,2024-01-01T00:30:00Z, y \n8,bad,z\n,2024-01-02T00:00:00Z,\n")
    write(folder, "c.csv", "id,horodate,valeur\n")
    got = {(r.meter_id, r.power_w) for r in load_csv_files(spark, folder, root).collect()}
    assert got == {('x,"1"\n', 5.0), ("", 6.0), (" y ", 7.0)}
    assert {r.reason for r in quarantined_rows(spark, root).collect()} == {"bad_time", "null_id"}
    assert load_csv_files(spark, folder, root).count() == 3
    write(folder, "d.csv", "valeur, horodate , id\n7,2024-01-01T00:30:00Z, y \n")
    assert load_csv_files(spark, folder, root).count() == 4
