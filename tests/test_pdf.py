import gzip

import pyarrow as pa
import pytest

from quire.functions import pdf
from quire.functions.pages import gzip_bytes
from tests import pdfs


def texts(doc: bytes) -> list[str]:
    return [bytes.fromhex(t.decode()).decode("utf-8") for t in pdf.page_texts(doc)]


def test_flat_document_splits_in_order():
    doc = pdfs.simple(["a", "b", "c"])
    pages = pdf.split_pages(doc)
    assert pdf.count_pages(doc) == 3
    assert [texts(p) for p in pages] == [["a"], ["b"], ["c"]]
    assert all(pdf.count_pages(p) == 1 for p in pages)


def test_crlf_line_ends():
    doc = pdfs.simple(["x", "y"], eol=b"\r\n")
    assert [texts(p) for p in pdf.split_pages(doc)] == [["x"], ["y"]]


def test_nested_tree_inherits_attributes_and_cuts_links():
    doc = pdfs.nested()
    pages = pdf.split_pages(doc)
    assert [texts(p) for p in pages] == [["first"], ["second"], ["third"]]
    first = pdf.Document(pages[0])
    (_, node, _), = first.pages()
    assert node["Rotate"] == 90
    assert node["MediaBox"] == [0, 0, 612, 792]
    assert "F1" in first.resolve(node["Resources"])["Font"]
    # the link annotation pointed at another page; that reference is cut
    annot = first.resolve(first.resolve(node["Annots"])[0])
    assert first.resolve(annot["Dest"])[0] is None
    second = pdf.Document(pages[1])
    (_, node2, _), = second.pages()
    assert node2["MediaBox"] == [0, 0, 300, 300]


def test_indirect_length_incremental_update_and_object_streams():
    assert texts(pdf.split_pages(pdfs.indirect_length())[0]) == ["indirect"]
    assert texts(pdf.split_pages(pdfs.incremental_update())[0]) == ["new"]
    assert texts(pdf.split_pages(pdfs.object_streams())[0]) == ["packed"]


def test_zero_pages_is_readable():
    assert pdf.count_pages(pdfs.zero_pages()) == 0
    assert pdf.split_pages(pdfs.zero_pages()) == []


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"<html><h1>502 Bad Gateway</h1></html>",
        pdfs.simple(["a"])[:150],
        pdfs.encrypted(),
        pdfs.cyclic(),
        bytes(range(256)) * 4,
    ],
)
def test_unreadable_documents_fail(data):
    with pytest.raises(pdf.PdfError):
        pdf.split_pages(data)


def test_gzip_is_deterministic_and_exact():
    payload = pdfs.simple(["z"])
    a, b = gzip_bytes(payload), gzip_bytes(payload)
    assert a == b
    assert gzip.decompress(a) == payload
    assert a[4:8] == b"\x00\x00\x00\x00"


def test_corrupted_documents_fail_cleanly():
    import random
    import time

    rng = random.Random(3)
    bases = [pdfs.nested(), pdfs.object_streams(), pdfs.incremental_update(), pdfs.simple(["a", "b"], eol=b"\r\n")]
    for _ in range(400):
        # made-up corrupted inputs: byte flips, deleted and inserted ranges
        doc = bytearray(rng.choice(bases))
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(doc))
            op = rng.random()
            if op < 0.4:
                doc[at] = rng.randrange(256)
            elif op < 0.7:
                del doc[at : at + rng.randint(1, 40)]
            else:
                doc[at:at] = bytes(rng.randrange(256) for _ in range(rng.randint(1, 5)))
        start = time.time()
        try:
            for page in pdf.split_pages(bytes(doc)):
                assert pdf.count_pages(page) == 1
        except pdf.PdfError:
            pass
        assert time.time() - start < 2


def test_end_marker_may_be_followed_by_other_bytes():
    assert pdf.count_pages(pdfs.simple(["a", "b"]) + b"\n" * 3000) == 2


def test_a_large_document_comes_in_bounded_batches(monkeypatch):
    from quire.functions import pages as kernels

    monkeypatch.setattr(kernels, "OUTPUT_BATCH_BYTES", 2000)
    monkeypatch.setattr(kernels, "HELD_BYTES", 2000)
    data = pdfs.simple([f"page {i}" for i in range(40)])
    run, schema = kernels.split_kernel([], compress=False)
    batches = list(run(iter([pa.RecordBatch.from_pydict({"s3_key": ["a"], "content": [data]})])))
    assert len(batches) > 5 and max(sum(b["payload_bytes"].to_pylist()[:-1]) for b in batches) < 4000
    rows = pa.Table.from_batches(batches, schema).to_pylist()
    assert [r["page_bytes"] for r in rows[:-1]] == pdf.split_pages(data)
    assert rows[-1]["total_pages"] == 40 and rows[-1]["payload_bytes"] == len(data)


def test_a_task_gets_objects_in_batches_of_bounded_size(spark, monkeypatch):
    from quire.operators import pages

    schema = pages.kernels.count_schema([])

    def sizes(extra):
        def run(batches):
            for batch in batches:
                yield pa.record_batch([pa.array([""]), pa.array([batch.nbytes]), pa.array([None], pa.string())], schema=schema)

        return run, schema

    monkeypatch.setattr(pages.kernels, "count_kernel", sizes)
    objects = spark.range(0, 400, 1, 1).selectExpr("cast(id AS string) AS s3_key", "cast(repeat('x', 100000) AS binary) AS content")
    got = [r["total_pages"] for r in pages.count_pages(objects).collect()]
    assert sum(got) > 40_000_000 and max(got) < 2 * pages.BATCH_BYTES


def shows(content: bytes, form: bytes = b"0 0 m") -> bytes:
    """A made-up one-page document with this content, which can draw a form as /X."""
    return pdfs.build({
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [3 0 R] /Count 1 /Resources << /XObject << /X 5 0 R >> >> >>",
        3: b"<< /Type /Page /Parent 2 0 R /Contents 4 0 R >>",
        4: pdfs.stream(content),
        5: pdfs.stream(form, "/Type /XObject /Subtype /Form"),
    })


@pytest.mark.parametrize("content", [b"(a) Tj", b"[<61> 5 (b)] TJ", b"[<61>] TJ", b"(a) '", b"1 2 (a) \"", b"<61> Tj (\\) Tj) Tj", b"<61> '"])
def test_text_in_other_forms_is_an_error(content):
    with pytest.raises(pdf.PdfError, match="other than"):
        pdf.page_texts(shows(b"BT " + content + b" ET"))
    with pytest.raises(pdf.PdfError):
        pdf.page_texts(shows(b"/X Do", b"BT " + content + b" ET"))


def test_text_drawn_by_a_form_is_an_error_and_look_alikes_are_not():
    with pytest.raises(pdf.PdfError, match="form"):
        pdf.page_texts(shows(b"q /X Do Q", pdfs.page_content("a")))
    content = b"% (a) Tj\n/Span << /ActualText (it's (b) Tj) >> BDC /F'1 9 Tf <61> Tj EMC BI /W 1 ID (' Tj EI /X Do"
    assert texts(shows(content, b"/X Do")) == ["a"]
