import gzip
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from stitchwork.llm.warc import Archive, ArchiveSettings
from stitchwork.sources.folders import Location, Scratch
from tests.helpers import BASE_TIME, assert_rows, make_df, collect_rows
from tests.llm.corpora import random_words, sha256

SETTINGS = ArchiveSettings(BASE_TIME, file_bytes=8_000, shard_bytes=40_000)


def generate_pages():
    """Generate synthetic pages, including one whose payload looks like a WARC record."""
    rng = random.Random(13)
    rows = [
        (
            page_id,
            f"https://site{rng.randrange(9)}.test/{page_id}",
            " ".join(random_words(rng, 60)),
        )
        for page_id in range(300)
    ]
    return rows + [
        (-5, "https://z.test/first", "é" * 50),
        (400, "https://a.test/copy", "é" * 50),
        (None, None, "é" * 50),
        (401, "https://a.test/small", "x" * 99),
        (402, "https://a.test/small", "x" * 99),
        (403, "", None),
        (404, "https://a.test/a b\r\nPage-ID: 1\0é%20", ""),
        (405, "about:blank", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
        (406, "https://a.test/long", " ".join(random_words(rng, 20_000))),
        rows[7],
    ]


def pages(spark, rows):
    schema = "page_id long, url string, html string, place int, shard int, payload int"
    return make_df(spark, rows, schema)


def write_test_archive(folder, pages_df, settings=SETTINGS):
    archive = Archive(folder)
    archive.write(pages_df, settings)
    return archive


def read_archive_files(archive):
    return {
        path.name: path.read_bytes()
        for path in Path(archive.folder.path).glob("*.warc.gz")
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = Location(spark, tmp_path_factory.mktemp("warc")) / "with space"
    return write_test_archive(folder, pages(spark, generate_pages()))


def test_pages_round_trip_and_duplicates_are_revisits_of_smallest_id(archive):
    *rows, duplicate = [
        (page_id, url, html or "") for page_id, url, html in generate_pages()
    ]
    revisits = {400: ("revisit", -5), None: ("revisit", -5)}
    expected = [
        (page_id, url, *revisits.get(page_id, ("response", None)), html)
        for page_id, url, html in rows
    ]
    assert_rows(
        archive.pages(), expected + [(*duplicate[:2], "revisit", 7, duplicate[2])]
    )


def test_files_are_sorted_by_url_rolled_by_size_and_listed_in_manifest(archive):
    files = read_archive_files(archive)
    manifest = sorted(collect_rows(archive.manifest()))
    assert 3 < len({shard for _, shard, *_ in manifest}) < len(manifest) == len(files)
    for name, _, record_count, size, digest in manifest:
        assert (size, digest) == (len(files[name]), sha256(files[name]))
        assert size <= SETTINGS.file_bytes or record_count == 1
    lines = b"".join(gzip.decompress(files[name]) for name in sorted(files)).split(
        b"\r\n"
    )
    assert lines[:2] == [b"WARC/1.1", b"WARC-Type: warcinfo"]
    urls = [line for line in lines if line.startswith(b"WARC-Target-URI: https://site")]
    assert len(urls) == 301 and urls == sorted(urls)


def test_rerun_after_crash_is_byte_identical_regardless_of_partitioning(
    spark, archive, folder, monkeypatch
):
    pages_df = pages(spark, generate_pages()[::-1]).repartition(7)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Scratch, "publish")
        write_test_archive(folder, pages_df)
    assert not (folder / "manifest").exists()
    assert read_archive_files(
        write_test_archive(folder, pages_df)
    ) == read_archive_files(archive)
    with pytest.raises(FileExistsError):
        write_test_archive(folder, pages_df)


def test_detects_corrupted_payload(spark, folder):
    corrupted_archive = write_test_archive(
        folder, pages(spark, [(1, "https://a.test/", "the original text")])
    )
    ((name, content),) = read_archive_files(corrupted_archive).items()
    corrupted_content = gzip.decompress(content).replace(b"original", b"tampered")
    Path(folder.path, name).write_bytes(gzip.compress(corrupted_content))
    with pytest.raises(PythonException, match="is damaged"):
        corrupted_archive.records().collect()


def test_empty_input_produces_empty_archive(spark, folder):
    empty_archive = write_test_archive(
        folder, pages(spark, []), replace(SETTINGS, least_shards=1)
    )
    assert_rows(empty_archive.pages(), [])
    assert not read_archive_files(empty_archive)
