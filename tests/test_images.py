import os
import tempfile

import pytest

from platewise.plans import meal_reports
from platewise.sources.tables import read_table


def eligible(rows):
    """What storage should hold: the newest row of each path, if its extension and length allow it."""
    newest = {}
    for photo_id, path, content in sorted(rows, key=lambda row: row[0]):
        newest[path] = bytes(content or b"")
    found = {}
    for path, content in newest.items():
        extension = (path or "").rpartition(".")[2].lower() if "." in (path or "") else None
        if extension in ("jpg", "jpeg", "png") and 1 <= len(content) <= 20 * 2**20:
            found[path] = (extension, len(content), content)
    return found


@pytest.mark.parametrize("size", ["sf0.001"])
def test_all_photos_come_back_from_storage(spark, data_dir, size):
    tables = os.path.join(data_dir, size)
    rows = [(r.photo_id, r.path, r.content) for r in read_table(spark, tables, "photo_files").collect()]
    found = meal_reports.read_images(spark, tables)
    assert found.columns == ["path", "format", "length", "content"]
    assert {r.path: (r.format, r.length, bytes(r.content)) for r in found.collect()} == eligible(rows)
