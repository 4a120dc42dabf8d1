"""A small PDF reader and writer that does only what page splitting needs.

It reads the cross-reference data (tables, streams, incremental updates and
object streams), walks the page tree depth-first carrying the inherited page
attributes, and writes each page as a standalone one-page PDF holding the
objects that page reaches. Links to other pages are cut (written as null).
Anything it cannot read safely -- empty or non-PDF bytes, truncated files,
encrypted files, broken or cyclic page trees -- raises ``PdfError``, so the
caller can fail that one document and never emit wrong pages.

Content streams are copied byte for byte, so a page keeps exactly the text it
shows in the source.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

# Page attributes a page inherits from its ancestors in the page tree.
INHERITABLE = ("Resources", "MediaBox", "CropBox", "Rotate")

_WS = b"\x00\t\n\x0c\r "


class PdfError(Exception):
    """The document cannot be read or split."""


class Name(str):
    """A PDF name, stored without its leading slash (raw, still #-escaped)."""


class Ref(tuple):
    """An indirect reference (object number, generation)."""

    def __new__(cls, num: int, gen: int = 0):
        return super().__new__(cls, (num, gen))


class LitStr(bytes):
    """A literal string, kept as the raw bytes between its parentheses."""


class HexStr(bytes):
    """A hex string, kept as the raw bytes between its angle brackets."""


class Real(str):
    """A real number, kept as its source text."""


class Keyword(str):
    """A bare keyword such as obj, endobj, stream or R."""


class Stream:
    """A stream object: its dictionary and its still-encoded data."""

    __slots__ = ("dict", "data")

    def __init__(self, d: dict, data: bytes):
        self.dict = d
        self.data = data


_TOKEN = re.compile(
    rb"""
    (?P<ws>(?:[\x00\t\n\x0c\r ]+|%[^\r\n]*)+)
  | (?P<dopen><<) | (?P<dclose>>>)
  | (?P<aopen>\[) | (?P<aclose>\])
  | (?P<name>/[^\x00\t\n\x0c\r ()<>\[\]{}/%]*)
  | (?P<hex><[0-9A-Fa-f\x00\t\n\x0c\r ]*>)
  | (?P<lit>\()
  | (?P<num>[+-]?(?:\d+\.?\d*|\.\d+))
  | (?P<kw>[A-Za-z_][A-Za-z0-9_.\-]*)
    """,
    re.X,
)
_INT = re.compile(rb"[+-]?\d+$")


def _literal_end(data: bytes, pos: int) -> int:
    """Index just after the ')' closing the literal string opened before pos."""
    depth = 1
    n = len(data)
    i = pos
    while i < n:
        c = data[i]
        if c == 0x5C:  # backslash escapes the next byte
            i += 2
            continue
        if c == 0x28:
            depth += 1
        elif c == 0x29:
            depth -= 1
            if depth == 0:
                return i + 1
        i += 1
    raise PdfError("unterminated string")


class _Parser:
    def __init__(self, data: bytes):
        self.data = data

    def token(self, pos: int):
        """(kind, value, end) of the next token after white space and comments."""
        data = self.data
        while True:
            m = _TOKEN.match(data, pos)
            if m is None:
                if pos >= len(data):
                    return ("eof", None, pos)
                raise PdfError(f"unexpected byte at {pos}")
            kind = m.lastgroup
            if kind == "ws":
                pos = m.end()
                continue
            return (kind, m.group(), m.end())

    def value(self, pos: int):
        """Parse one object starting at pos; returns (value, end)."""
        kind, tok, end = self.token(pos)
        if kind == "dopen":
            d = {}
            pos = end
            while True:
                k2, t2, e2 = self.token(pos)
                if k2 == "dclose":
                    return d, e2
                if k2 != "name":
                    raise PdfError("bad dictionary key")
                v, pos = self.value(e2)
                d[Name(t2[1:].decode("latin-1"))] = v
        if kind == "aopen":
            arr = []
            pos = end
            while True:
                k2, _, e2 = self.token(pos)
                if k2 == "aclose":
                    return arr, e2
                v, pos = self.value(pos)
                arr.append(v)
        if kind == "name":
            return Name(tok[1:].decode("latin-1")), end
        if kind == "hex":
            return HexStr(tok[1:-1]), end
        if kind == "lit":
            close = _literal_end(self.data, end)
            return LitStr(self.data[end : close - 1]), close
        if kind == "num":
            if _INT.match(tok):
                num = int(tok)
                # "num gen R" is a reference.
                k2, t2, e2 = self.token(end)
                if k2 == "num" and _INT.match(t2):
                    k3, t3, e3 = self.token(e2)
                    if k3 == "kw" and t3 == b"R":
                        return Ref(num, int(t2)), e3
                return num, end
            return Real(tok.decode("ascii")), end
        if kind == "kw":
            if tok == b"true":
                return True, end
            if tok == b"false":
                return False, end
            if tok == b"null":
                return None, end
            return Keyword(tok.decode("latin-1")), end
        raise PdfError(f"unexpected token {kind} at {pos}")


def _png_unpredict(raw: bytes, columns: int) -> bytes:
    row_len = columns + 1
    if len(raw) % row_len:
        raise PdfError("bad predictor data")
    out = bytearray()
    prev = bytearray(columns)
    for r in range(0, len(raw), row_len):
        ftype = raw[r]
        row = bytearray(raw[r + 1 : r + row_len])
        if ftype == 1:
            for i in range(1, columns):
                row[i] = (row[i] + row[i - 1]) & 0xFF
        elif ftype == 2:
            for i in range(columns):
                row[i] = (row[i] + prev[i]) & 0xFF
        elif ftype == 3:
            for i in range(columns):
                left = row[i - 1] if i else 0
                row[i] = (row[i] + ((left + prev[i]) >> 1)) & 0xFF
        elif ftype == 4:
            for i in range(columns):
                a = row[i - 1] if i else 0
                b = prev[i]
                c = prev[i - 1] if i else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                row[i] = (row[i] + pred) & 0xFF
        elif ftype != 0:
            raise PdfError("unknown predictor")
        out += row
        prev = row
    return bytes(out)


class Document:
    """A parsed PDF: trailer, cross-reference map and lazily loaded objects."""

    def __init__(self, data: bytes):
        if not data:
            raise PdfError("empty content")
        if not data.startswith(b"%PDF-"):
            raise PdfError("not a PDF: missing %PDF- header")
        self.data = data
        self.version = data[5:8].decode("latin-1") if re.match(rb"\d\.\d", data[5:8]) else "1.4"
        self.parser = _Parser(data)
        self.xref: dict[int, tuple] = {}
        self.cache: dict[int, object] = {}
        self._scanned: dict[int, int] | None = None
        sx = data.rfind(b"startxref")
        if sx < 0 or data.find(b"%%EOF", sx) < 0:
            raise PdfError("truncated: no cross-reference and end marker")
        m = re.match(rb"startxref[\x00\t\n\x0c\r ]+(\d+)", data[sx : sx + 64])
        if not m:
            raise PdfError("truncated: bad startxref")
        start = int(m.group(1))
        try:
            self.trailer = self._read_xref_chain(start)
        except (PdfError, ValueError, IndexError, zlib.error):
            self.trailer = self._rebuild()
        if "Root" not in self.trailer:
            self.trailer = self._rebuild()
        if "Encrypt" in self.trailer:
            raise PdfError("encrypted document")

    # -- cross-reference -------------------------------------------------
    def _read_xref_chain(self, start: int) -> dict:
        trailer = None
        seen = set()
        pos = start
        while pos is not None:
            if pos in seen or pos >= len(self.data):
                raise PdfError("bad xref chain")
            seen.add(pos)
            kind, tok, end = self.parser.token(pos)
            if kind == "kw" and tok == b"xref":
                sect = self._read_xref_table(end)
            else:
                sect = self._read_xref_stream(pos)
            if trailer is None:
                trailer = sect
            if isinstance(sect.get("XRefStm"), int):
                self._read_xref_stream(sect["XRefStm"])
            prev = sect.get("Prev")
            pos = prev if isinstance(prev, int) else None
        return trailer

    def _read_xref_table(self, pos: int) -> dict:
        data = self.data
        p = self.parser
        while True:
            kind, tok, end = p.token(pos)
            if kind == "kw" and tok == b"trailer":
                trailer, _ = p.value(end)
                if not isinstance(trailer, dict):
                    raise PdfError("bad trailer")
                return trailer
            if kind != "num":
                raise PdfError("bad xref table")
            first = int(tok)
            _, tok2, end2 = p.token(end)
            count = int(tok2)
            pos = end2
            while data[pos : pos + 1] in (b" ", b"\r", b"\n"):
                pos += 1
            for i in range(count):
                m = re.match(rb"(\d{10})[ ](\d{5})[ ]([nf])", data[pos : pos + 20])
                if not m:
                    raise PdfError("bad xref entry")
                num = first + i
                if num not in self.xref:
                    if m.group(3) == b"n":
                        self.xref[num] = (1, int(m.group(1)), int(m.group(2)))
                    else:
                        self.xref[num] = (0,)
                pos += 20
                while data[pos : pos + 1] in (b" ", b"\r", b"\n"):
                    pos += 1

    def _read_xref_stream(self, pos: int) -> dict:
        obj = self._object_at(pos, None)
        if not isinstance(obj, Stream) or obj.dict.get("Type") != "XRef":
            raise PdfError("bad xref stream")
        d = obj.dict
        raw = self.decode(obj)
        w = d.get("W")
        if not isinstance(w, list) or len(w) != 3:
            raise PdfError("bad xref stream widths")
        index = d.get("Index") or [0, d.get("Size", 0)]
        rec = sum(w)
        off = 0
        for j in range(0, len(index), 2):
            first, count = index[j], index[j + 1]
            for i in range(count):
                fields = []
                for width in w:
                    v = int.from_bytes(raw[off : off + width], "big") if width else None
                    off += width
                    fields.append(v)
                t = 1 if fields[0] is None else fields[0]
                num = first + i
                if num in self.xref:
                    continue
                if t == 1:
                    self.xref[num] = (1, fields[1], fields[2] or 0)
                elif t == 2:
                    self.xref[num] = (2, fields[1], fields[2])
                else:
                    self.xref[num] = (0,)
        if off > len(raw) + rec:
            raise PdfError("short xref stream")
        return d

    def _rebuild(self) -> dict:
        """Recover object offsets by scanning when the cross-reference is wrong."""
        self.xref = {}
        self.cache = {}
        for m in re.finditer(rb"(?<![0-9])(\d+)[\x00\t\n\x0c\r ]+(\d+)[\x00\t\n\x0c\r ]+obj\b", self.data):
            self.xref[int(m.group(1))] = (1, m.start(), int(m.group(2)))
        trailer = None
        for m in re.finditer(rb"trailer", self.data):
            try:
                t, _ = self.parser.value(m.end())
                if isinstance(t, dict):
                    trailer = t
            except PdfError:
                continue
        if trailer is None:
            for num in self.xref:
                try:
                    o = self.get(num)
                except PdfError:
                    continue
                if isinstance(o, Stream) and o.dict.get("Type") == "XRef":
                    trailer = o.dict
        if trailer is None or "Root" not in trailer:
            raise PdfError("no document catalog")
        return trailer

    # -- objects ---------------------------------------------------------
    def _object_at(self, pos: int, expect: int | None):
        p = self.parser
        k1, t1, e1 = p.token(pos)
        k2, t2, e2 = p.token(e1)
        k3, t3, e3 = p.token(e2)
        if not (k1 == "num" and k2 == "num" and k3 == "kw" and t3 == b"obj"):
            raise PdfError(f"no object at offset {pos}")
        if expect is not None and int(t1) != expect:
            raise PdfError("object number mismatch")
        value, end = p.value(e3)
        k4, t4, e4 = p.token(end)
        if isinstance(value, dict) and k4 == "kw" and t4 == b"stream":
            data = self.data
            s = e4
            if data[s : s + 2] == b"\r\n":
                s += 2
            elif data[s : s + 1] in (b"\n", b"\r"):
                s += 1
            length = value.get("Length")
            if isinstance(length, Ref):
                length = self.get(length[0])
            stop = None
            if isinstance(length, int) and length >= 0:
                after = data[s + length : s + length + 32].lstrip(_WS)
                if after.startswith(b"endstream"):
                    stop = s + length
            if stop is None:
                idx = data.find(b"endstream", s)
                if idx < 0:
                    raise PdfError("unterminated stream")
                stop = idx
                while stop > s and data[stop - 1 : stop] in (b"\n", b"\r"):
                    stop -= 1
            return Stream(value, data[s:stop])
        return value

    def _scan_index(self) -> dict[int, int]:
        if self._scanned is None:
            self._scanned = {}
            for m in re.finditer(rb"(?<![0-9])(\d+)[\x00\t\n\x0c\r ]+(\d+)[\x00\t\n\x0c\r ]+obj\b", self.data):
                self._scanned[int(m.group(1))] = m.start()
        return self._scanned

    def get(self, num: int):
        """The object with this number, or None when it does not exist."""
        if num in self.cache:
            return self.cache[num]
        self.cache[num] = None  # guards against reference loops while loading
        entry = self.xref.get(num)
        obj = None
        if entry is not None and entry[0] == 1:
            try:
                obj = self._object_at(entry[1], num)
            except PdfError:
                pos = self._scan_index().get(num)
                if pos is None:
                    raise
                obj = self._object_at(pos, num)
        elif entry is not None and entry[0] == 2:
            obj = self._from_object_stream(entry[1], entry[2], num)
        elif entry is None:
            pos = self._scan_index().get(num)
            if pos is not None:
                obj = self._object_at(pos, num)
        self.cache[num] = obj
        return obj

    def _from_object_stream(self, stm_num: int, index: int, num: int):
        stm = self.get(stm_num)
        if not isinstance(stm, Stream) or stm.dict.get("Type") != "ObjStm":
            raise PdfError("bad object stream")
        raw = self.decode(stm)
        n = stm.dict.get("N", 0)
        first = stm.dict.get("First", 0)
        sub = _Parser(raw)
        pos = 0
        offsets = []
        for _ in range(n):
            _, a, pos = sub.token(pos)
            _, b, pos = sub.token(pos)
            offsets.append((int(a), int(b)))
        for onum, off in offsets:
            if onum == num:
                value, _ = sub.value(first + off)
                return value
        raise PdfError("object missing from object stream")

    def resolve(self, v):
        seen = 0
        while isinstance(v, Ref):
            v = self.get(v[0])
            seen += 1
            if seen > 64:
                raise PdfError("reference loop")
        return v

    def decode(self, stream: Stream) -> bytes:
        """Decoded data of a stream (Flate with PNG predictors only)."""
        filters = self.resolve(stream.dict.get("Filter"))
        if filters is None:
            return stream.data
        if not isinstance(filters, list):
            filters = [filters]
        data = stream.data
        parms = self.resolve(stream.dict.get("DecodeParms"))
        parms = parms[0] if isinstance(parms, list) and parms else parms
        for f in filters:
            if f != "FlateDecode":
                raise PdfError(f"unsupported filter {f}")
            try:
                data = zlib.decompress(data)
            except zlib.error as exc:
                raise PdfError(f"damaged compressed stream: {exc}") from exc
            if isinstance(parms, dict) and isinstance(parms.get("Predictor"), int) and parms["Predictor"] >= 10:
                data = _png_unpredict(data, int(parms.get("Columns", 1)))
        return data

    # -- page tree -------------------------------------------------------
    def pages(self) -> list[tuple]:
        """Leaves of the page tree in order: (ref, page dict, inherited attrs).

        Also records every page-tree node in ``self.tree_refs``.
        """
        root = self.resolve(self.trailer.get("Root"))
        if not isinstance(root, dict):
            raise PdfError("page tree: no catalog")
        top = root.get("Pages")
        out: list[tuple] = []
        self.tree_refs: set = set()
        if isinstance(self.trailer.get("Root"), Ref):
            self.tree_refs.add(self.trailer["Root"])
        # Iterative depth-first walk; the stack holds (node, inherited, path).
        stack = [(top, {}, frozenset())]
        while stack:
            ref, inherited, path = stack.pop()
            if isinstance(ref, Ref):
                if ref in path:
                    raise PdfError("page tree: cycle")
                node = self.get(ref[0])
                path = path | {ref}
                self.tree_refs.add(ref)
            else:
                node = ref
            if not isinstance(node, dict):
                raise PdfError("page tree: missing or invalid node")
            typ = node.get("Type")
            kids = self.resolve(node.get("Kids"))
            if typ == "Pages" or (typ != "Page" and kids is not None):
                if not isinstance(kids, list):
                    raise PdfError("page tree: node without kids")
                attrs = dict(inherited)
                for k in INHERITABLE:
                    if k in node:
                        attrs[k] = node[k]
                for kid in reversed(kids):
                    stack.append((kid, attrs, path))
            elif typ == "Page" or typ is None:
                out.append((ref, node, inherited))
            else:
                raise PdfError(f"page tree: unexpected node type {typ}")
        return out


# -- writing -------------------------------------------------------------
def _ser(v, out: bytearray) -> None:
    if v is None:
        out += b"null"
    elif v is True:
        out += b"true"
    elif v is False:
        out += b"false"
    elif isinstance(v, Ref):
        out += b"%d %d R" % (v[0], v[1])
    elif isinstance(v, Name):
        out += b"/" + v.encode("latin-1")
    elif isinstance(v, (Real, Keyword)):
        out += v.encode("latin-1")
    elif isinstance(v, int):
        out += b"%d" % v
    elif isinstance(v, float):
        out += (b"%.6f" % v).rstrip(b"0").rstrip(b".")
    elif isinstance(v, HexStr):
        out += b"<" + bytes(v) + b">"
    elif isinstance(v, LitStr):
        out += b"(" + bytes(v) + b")"
    elif isinstance(v, list):
        out += b"["
        for i, x in enumerate(v):
            if i:
                out += b" "
            _ser(x, out)
        out += b"]"
    elif isinstance(v, dict):
        out += b"<<"
        for k, x in v.items():
            out += b" /" + k.encode("latin-1") + b" "
            _ser(x, out)
        out += b" >>"
    elif isinstance(v, Stream):
        d = dict(v.dict)
        d[Name("Length")] = len(v.data)
        _ser(d, out)
        out += b"\nstream\n" + v.data + b"\nendstream"
    else:
        raise PdfError(f"cannot write {type(v).__name__}")


def _write(version: str, objects: list) -> bytes:
    out = bytearray(b"%PDF-" + version.encode("latin-1") + b"\n%\xe2\xe3\xcf\xd3\n")
    offsets = []
    for i, obj in enumerate(objects, start=1):
        offsets.append(len(out))
        out += b"%d 0 obj\n" % i
        _ser(obj, out)
        out += b"\nendobj\n"
    xref_at = len(out)
    out += b"xref\n0 %d\n0000000000 65535 f\r\n" % (len(objects) + 1)
    for off in offsets:
        out += b"%010d 00000 n\r\n" % off
    out += b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (len(objects) + 1, xref_at)
    return bytes(out)


def single_page_pdf(doc: Document, leaf: tuple) -> bytes:
    """A standalone PDF holding one page and the objects it reaches."""
    ref, node, inherited = leaf
    page = {k: v for k, v in node.items() if k != "Parent"}
    for k in INHERITABLE:
        if k not in page and k in inherited:
            page[Name(k)] = inherited[k]
    page[Name("Type")] = Name("Page")
    tree = doc.tree_refs
    numbers: dict = {}
    if isinstance(ref, Ref):
        numbers[ref] = 3
    objects: list = [None, None, None]
    pending: list = []

    def visit(v):
        if isinstance(v, Ref):
            if v in tree and v != ref:
                return None
            num = numbers.get(v)
            if num is None:
                target = doc.get(v[0])
                if target is None:
                    return None
                objects.append(None)
                num = len(objects)
                numbers[v] = num
                pending.append((num, target))
            return Ref(num, 0)
        if isinstance(v, dict):
            return {k: visit(x) for k, x in v.items()}
        if isinstance(v, list):
            return [visit(x) for x in v]
        if isinstance(v, Stream):
            return Stream({k: visit(x) for k, x in v.dict.items() if k != "Length"}, v.data)
        return v

    new_page = visit(page)
    while pending:
        num, target = pending.pop()
        objects[num - 1] = visit(target)
    new_page[Name("Parent")] = Ref(2, 0)
    objects[0] = {Name("Type"): Name("Catalog"), Name("Pages"): Ref(2, 0)}
    objects[1] = {Name("Type"): Name("Pages"), Name("Kids"): [Ref(3, 0)], Name("Count"): 1}
    objects[2] = new_page
    return _write(doc.version, objects)


def count_pages(data: bytes) -> int:
    """Number of page leaves; raises PdfError for unreadable documents."""
    return len(Document(data).pages())


def each_page(data: bytes) -> Iterator[bytes]:
    """Every page as its own PDF, in page-tree order, made as it is taken."""
    doc = Document(data)
    for leaf in doc.pages():
        yield single_page_pdf(doc, leaf)


def split_pages(data: bytes) -> list[bytes]:
    """Every page as its own PDF, in page-tree order; all pages or an error."""
    return list(each_page(data))


# What matters in a content stream: names, text shown as a hex string, text shown otherwise; what can only look like it is skipped.
_SHOWN = re.compile(
    rb"""
    (?P<skip>%[^\r\n]*|\bID\s.*?\sEI(?!\S))
  | (?P<name>/[^\x00\t\n\x0c\r ()<>\[\]{}/%]*)(?P<drawn>\s+Do\b)?
  | (?P<lit>\()
  | <(?P<hex>[0-9A-Fa-f\s]*)>\s*Tj
  | (?P<other>Tj|TJ|['"])
    """,
    re.X | re.S,
)


def _shown(content: bytes) -> tuple[bytes, list[str]]:
    """The hex strings that a content stream shows and the names of the objects it draws; an error for text in other forms."""
    shown, drawn, pos = b"", [], 0
    while m := _SHOWN.search(content, pos):
        pos = m.end()
        if m["lit"]:
            pos = _literal_end(content, pos)
        elif m["other"]:
            raise PdfError("text is shown in a form other than single hex strings")
        elif m["drawn"]:
            drawn.append(m["name"][1:].decode("latin-1"))
        shown += m["hex"] or b""
    return shown, drawn


def _refuse_drawn_text(doc: Document, names: list[str], resources: object) -> None:
    """Raise an error if one of the named objects, or one that it draws, is a form that shows text."""
    pending, seen = [(name, resources) for name in names], set()
    while pending:
        name, resources = pending.pop()
        objects = doc.resolve((doc.resolve(resources) or {}).get("XObject")) or {}
        form = doc.resolve(objects.get(name))
        if not isinstance(form, Stream) or doc.resolve(form.dict.get("Subtype")) != "Form" or id(form) in seen:
            continue
        seen.add(id(form))
        shown, drawn = _shown(doc.decode(form))
        if shown:
            raise PdfError("text is shown by a form that the page draws")
        pending += [(d, form.dict.get("Resources", resources)) for d in drawn]


def page_texts(data: bytes) -> list[bytes]:
    """The hex strings that each page's content shows, in page order; raises PdfError if a page shows text in another form."""
    doc = Document(data)
    out = []
    for _, node, inherited in doc.pages():
        contents = doc.resolve(node.get("Contents"))
        parts = [doc.resolve(c) for c in (contents if isinstance(contents, list) else [contents])]
        shown, drawn = _shown(b"\n".join(doc.decode(s) for s in parts if isinstance(s, Stream)))
        _refuse_drawn_text(doc, drawn, node.get("Resources", inherited.get("Resources")))
        out.append(shown)
    return out
