"""Archive unpacking and XML checks on archives and texts built by the tests."""

import gzip
import io
import os
import tarfile
import tracemalloc
import tempfile

import pytest

from confsmith.functions.xmlcheck import inspect_xml
from confsmith.sinks.archives import read_tar_files, write_tar_archives
from confsmith.sources.archives import broken_archives, member_batches, read_archives, read_members, unpack_archives


def make_tar(members) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tf:
        for kind, name, data in members:
            info = tarfile.TarInfo(name)
            if kind == "dir":
                info.type = tarfile.DIRTYPE
                tf.addfile(info)
            elif kind == "link":
                info.type = tarfile.SYMTYPE
                info.linkname = "target"
                tf.addfile(info)
            else:
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))
    return gzip.compress(buf.getvalue())


GOOD = make_tar([("dir", "conf", b""), ("file", "conf/a", b"x\n"), ("link", "conf/l", b""),
                 ("file", "conf/empty", b""), ("file", "conf/a", b"second\n")])


def test_read_members_skips_dirs_and_links_keeps_duplicates():
    assert list(read_members(GOOD)) == [("conf/a", b"x\n"), ("conf/empty", b""), ("conf/a", b"second\n")]


def test_truncated_and_corrupt_archives_raise():
    with pytest.raises(ValueError):
        list(read_members(GOOD[: len(GOOD) // 2]))
    raw = bytearray(gzip.decompress(GOOD))
    raw[512 * 3 + 100:512 * 3 + 148] = b"\xff" * 48  # made-up damage to the third header
    with pytest.raises(ValueError):
        list(read_members(gzip.compress(bytes(raw))))
    with pytest.raises(ValueError):
        list(read_members(b"not gzip at all"))


def test_large_archives_are_unpacked_in_small_memory():
    """Made-up members of zeros: 256 MB that compress to a few hundred bytes each."""
    raw = io.BytesIO()
    with tarfile.open(fileobj=raw, mode="w:gz") as tar:
        for k in range(256):
            info = tarfile.TarInfo(f"m{k}")
            info.size = 1 << 20
            tar.addfile(info, io.BytesIO(bytes(info.size)))
    tracemalloc.start()
    sizes = [[len(data) for _, _, data in batch] for batch in member_batches(raw.getvalue(), most=2 << 20)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes, []) == [1 << 20] * 256 and max(map(len, sizes)) == 3 and peak < 32 << 20
    broken, batches = raw.getvalue()[:-200], []
    with pytest.raises(ValueError):
        batches.extend(member_batches(broken, most=2 << 20))
    assert batches == []


def test_tar_archives_are_written_and_replaced(spark, tmp_path):
    """Made-up files of three owners, read back by tarfile; a second write replaces one owner's archive only."""
    schema, path = "owner string, name string, text string", str(tmp_path / "tars")
    files = [("0123", "a/b", "x\r\n"), ("0123", "é", ""), ("1e5", "n" * 200, "日本"), ("1e5", None, "lost"), ("c d", "z", None)]
    write_tar_archives(spark.createDataFrame(files, schema), path, "owner", "name", "text")
    write_tar_archives(spark.createDataFrame([("0123", "new", "y")], schema), path, "owner", "name", "text")
    got = {r["owner"]: list(read_members(bytes(r["content"]))) for r in read_tar_files(spark, path, "owner").collect()}
    assert got == {"0123": [("new", b"y")], "1e5": [("n" * 200, "日本".encode())], "c d": [("z", b"")]}


def test_unpack_and_report(spark):
    df = spark.createDataFrame([("good.tar.gz", "v1", GOOD), ("bad.tar.gz", "v1", GOOD[:40])],
                               "archive string, template_set string, content binary")
    rows = [(r.archive, r.member_index, r.member, r.size) for r in unpack_archives(df).collect()]
    assert sorted(rows) == [("good.tar.gz", 0, "conf/a", 2), ("good.tar.gz", 1, "conf/empty", 0),
                            ("good.tar.gz", 2, "conf/a", 7)]
    assert [r.archive for r in broken_archives(df).collect()] == ["bad.tar.gz"]


def test_read_archives_from_files(spark):
    folder = tempfile.mkdtemp(prefix="confsmith-archives-")
    for i in range(3):
        with open(os.path.join(folder, f"shard-{i}.tar.gz"), "wb") as fh:
            fh.write(make_tar([("file", f"docs/{i}.txt", f"doc {i}\n".encode())]))
    got = sorted((r.member, bytes(r.content)) for r in read_archives(spark, folder).collect())
    assert got == [(f"docs/{i}.txt", f"doc {i}\n".encode()) for i in range(3)]


def test_inspect_xml():
    ok = inspect_xml("<configuration><property><name> a </name><value>1</value></property>"
                     "<property><name>b</name></property><other/></configuration>")
    assert ok == {"reason": None, "props": [{"name": "a", "value": "1"}, {"name": "b", "value": None}]}
    assert inspect_xml(None)["reason"] == "null"
    assert inspect_xml("")["reason"] == "empty"
    # Made-up documents: an external entity is never fetched, a prefix needs no declaration, and text is already decoded.
    for good, value in [("<!DOCTYPE a [<!ENTITY e SYSTEM 'file:///etc/passwd'>]><a><property><name>n</name>"
                         "<value>x&e;y</value></property></a>", "xy"),
                        ("<x:a><x:property><x:value>1</x:value></x:property></x:a>", "1"),
                        ("<?xml version='1.0' encoding='ISO-8859-1'?><a><property><value>é</value></property></a>", "é")]:
        found = inspect_xml(good)
        assert found["reason"] is None and found["props"][0]["value"] == value, good
    # A made-up file whose last property is left open, with a comment after the root.
    left_open = inspect_xml("<a><property><name>n</name></property><property><value> 1 </value></a> <!-- </b> -->\n")
    assert left_open == {"reason": "malformed", "props": [{"name": "n", "value": None}, {"name": None, "value": "1"}]}
    # Made-up bad documents.
    for bad in ["<a><b></a>", "<a/><b/>", "<a>\x01</a>", "text only"]:
        assert inspect_xml(bad) == {"reason": "malformed", "props": None}, bad
