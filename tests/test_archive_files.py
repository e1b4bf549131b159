"""Raw archive round trip and folder listing."""

import os
from headway.sources.archive_files import list_objects
from headway.sources.tables import read_table


def test_list_objects_matches_walk(spark, tmp_path):
    folder = tmp_path / "bucket"
    (folder / "a" / "dt=2024-10-08").mkdir(parents=True)
    (folder / "a" / "dt=2024-10-08" / "x.json").write_text("{}")
    (folder / "b.json").write_text("[1, 2, 3]")
    listed = {r.object_name: r.size_bytes for r in list_objects(spark, str(folder), "raw-prod").collect()}
    walked = {}
    for d, _, files in os.walk(folder):
        for f in files:
            p = os.path.join(d, f)
            walked[os.path.relpath(p, folder)] = os.path.getsize(p)
    assert listed == walked
