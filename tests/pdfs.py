"""Hand-written PDF documents for tests; all made up for the tests.

``build`` lays out numbered objects and writes a correct cross-reference
table, so tests can state structures directly.
"""

from __future__ import annotations

import zlib


def page_content(text: str) -> bytes:
    return b"BT /F1 11 Tf 72 720 Td <" + text.encode("utf-8").hex().upper().encode() + b"> Tj ET"


def stream(body: bytes, extra: str = "") -> bytes:
    return b"<< /Length %d %s >>\nstream\n" % (len(body), extra.encode()) + body + b"\nendstream"


def build(objects: dict[int, bytes], root: int = 1, trailer_extra: str = "", eol: bytes = b"\n") -> bytes:
    out = bytearray(b"%PDF-1.4" + eol + b"%\xe2\xe3\xcf\xd3" + eol)
    offsets = {}
    for num in sorted(objects):
        offsets[num] = len(out)
        out += b"%d 0 obj" % num + eol + objects[num] + eol + b"endobj" + eol
    size = max(objects) + 1
    xref = len(out)
    out += b"xref" + eol + b"0 %d" % size + eol + b"0000000000 65535 f\r\n"
    for num in range(1, size):
        if num in offsets:
            out += b"%010d 00000 n\r\n" % offsets[num]
        else:
            out += b"0000000000 65535 f\r\n"
    out += b"trailer" + eol + b"<< /Size %d /Root %d 0 R %s >>" % (size, root, trailer_extra.encode()) + eol
    out += b"startxref" + eol + b"%d" % xref + eol + b"%%EOF" + eol
    return bytes(out)


FONT = b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica >>"


def simple(texts: list[str], eol: bytes = b"\n") -> bytes:
    """Flat page tree, one page per text."""
    objs = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 3: FONT}
    kids = []
    num = 4
    for t in texts:
        objs[num] = b"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>" % (num + 1)
        objs[num + 1] = stream(page_content(t))
        kids.append(b"%d 0 R" % num)
        num += 2
    objs[2] = b"<< /Type /Pages /Kids [" + b" ".join(kids) + b"] /Count %d /MediaBox [0 0 612 792] >>" % len(texts)
    return build(objs, eol=eol)


def nested() -> bytes:
    """Nested tree with inherited resources and rotation, a shared font and a link between pages."""
    objs = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [10 0 R 11 0 R] /Count 3 /MediaBox [0 0 612 792] /Rotate 90 >>",
        3: FONT,
        4: b"<< /Type /Page /Parent 10 0 R /Contents 5 0 R /Annots [12 0 R] >>",
        5: stream(page_content("first")),
        6: b"<< /Type /Page /Parent 11 0 R /Contents 7 0 R /MediaBox [0 0 300 300] >>",
        7: stream(page_content("second")),
        8: b"<< /Type /Page /Parent 11 0 R /Contents 9 0 R >>",
        9: stream(page_content("third")),
        10: b"<< /Type /Pages /Parent 2 0 R /Kids [4 0 R] /Count 1 /Resources << /Font << /F1 3 0 R >> >> >>",
        11: b"<< /Type /Pages /Parent 2 0 R /Kids [6 0 R 8 0 R] /Count 2 /Resources << /Font << /F1 3 0 R >> >> >>",
        12: b"<< /Type /Annot /Subtype /Link /Rect [0 0 10 10] /Dest [8 0 R /Fit] >>",
    }
    return build(objs)


def indirect_length() -> bytes:
    body = page_content("indirect")
    objs = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [4 0 R] /Count 1 /MediaBox [0 0 612 792] >>",
        3: FONT,
        4: b"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >> /Contents 5 0 R >>",
        5: b"<< /Length 6 0 R >>\nstream\n" + body + b"\nendstream",
        6: b"%d" % len(body),
    }
    return build(objs)


def incremental_update() -> bytes:
    """A one-page file followed by an update that replaces the page's content."""
    base = simple(["old"])
    new_content = stream(page_content("new"))
    start = len(base)
    addition = b"5 0 obj\n" + new_content + b"\nendobj\n"
    xref_at = start + len(addition)
    prev = int(base[base.rfind(b"startxref") + 10 :].split()[0])
    tail = (
        b"xref\n0 1\n0000000000 65535 f\r\n5 1\n%010d 00000 n\r\n" % start
        + b"trailer\n<< /Size 6 /Root 1 0 R /Prev %d >>\nstartxref\n%d\n%%%%EOF\n" % (prev, xref_at)
    )
    return base + addition + tail


def object_streams() -> bytes:
    """Pages and catalog inside a compressed object stream, indexed by a cross-reference stream."""
    inner = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [4 0 R] /Count 1 /MediaBox [0 0 612 792] >>",
        3: FONT,
        4: b"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >> /Contents 5 0 R >>",
    }
    header = b""
    body = b""
    for num, obj in inner.items():
        header += b"%d %d " % (num, len(body))
        body += obj + b"\n"
    packed = zlib.compress(header + body)
    out = bytearray(b"%PDF-1.5\n%\xe2\xe3\xcf\xd3\n")
    off5 = len(out)
    out += b"5 0 obj\n" + stream(page_content("packed")) + b"\nendobj\n"
    off6 = len(out)
    out += (
        b"6 0 obj\n<< /Type /ObjStm /N 4 /First %d /Filter /FlateDecode /Length %d >>\nstream\n" % (len(header), len(packed))
        + packed
        + b"\nendstream\nendobj\n"
    )
    off7 = len(out)
    entries = [(0, 0, 255)]
    entries += [(2, 6, i) for i in range(4)]
    entries += [(1, off5, 0), (1, off6, 0), (1, off7, 0)]
    raw = b"".join(bytes([t]) + f.to_bytes(4, "big") + g.to_bytes(2, "big") for t, f, g in entries)
    data = zlib.compress(raw)
    out += (
        b"7 0 obj\n<< /Type /XRef /Size 8 /W [1 4 2] /Root 1 0 R /Filter /FlateDecode /Length %d >>\nstream\n" % len(data)
        + data
        + b"\nendstream\nendobj\n"
    )
    out += b"startxref\n%d\n%%%%EOF\n" % off7
    return bytes(out)


def zero_pages() -> bytes:
    return build({1: b"<< /Type /Catalog /Pages 2 0 R >>", 2: b"<< /Type /Pages /Kids [] /Count 0 >>"})


def cyclic() -> bytes:
    objs = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [3 0 R] /Count 1 >>",
        3: b"<< /Type /Pages /Parent 2 0 R /Kids [2 0 R] /Count 1 >>",
    }
    return build(objs)


def encrypted() -> bytes:
    return simple(["secret"]).replace(
        b"/Root 1 0 R ", b"/Root 1 0 R /Encrypt << /Filter /Standard /V 1 /R 2 /O <00> /U <00> /P -44 >> "
    )
