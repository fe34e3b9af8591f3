"""Uploaded files keyed by content (the file bytes are made up for the test)."""

from __future__ import annotations

import hashlib
import os
import tempfile

from venue_analytics.sources.uploads import content_manifest


def test_content_manifest_keys_by_bytes(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    blobs = {"a/1.jpg": b"\xff\xd8 first", "a/2.jpg": b"\xff\xd8 second", "b/copy.jpg": b"\xff\xd8 first",
             "b/empty.jpg": b""}
    for name, data in blobs.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    rows = {r.path.split(folder)[-1].lstrip("/"): r for r in content_manifest(spark, folder).collect()}
    assert set(rows) == {name for name, data in blobs.items() if data}
    for name, data in blobs.items():
        if not data:
            continue
        assert rows[name].key == hashlib.sha256(data).hexdigest()
        assert rows[name].length == len(data)
    assert rows["a/1.jpg"].copies == 2 and rows["a/2.jpg"].copies == 1
