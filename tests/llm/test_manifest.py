import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from quire.llm.manifest import LEVELS, prove_rows, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, at=None):
    """The root of some nodes and, for the node at ``at``, its siblings on the way up as (left, right)."""
    path = []
    while len(nodes) > 1:
        if at is not None:
            first = at // 2 * 2
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 2])))
            at //= 2
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], path


def expected(rows):
    """Plain version: every row's siblings taken from whole trees. Rows are (id, group, value)."""
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], leaf(r)))
    trees = [[leaf(r) for r in g] for _, g in groupby(order, key=lambda r: r[1])]
    tops = [climb(t)[0] for t in trees]
    out, i = [], 0
    for t, tree in enumerate(trees):
        for at in range(len(tree)):
            path = climb(tree, at)[1] + climb(tops, t)[1]
            claim = leaf((*order[i][:2], "changed")) if order[i][0] % 5 == 0 else tree[at]
            root = claim
            for left, right in path:
                root = sha(left + root + right)
            out.append((order[i][0], tree[at], tops[t], climb(tops)[0], sha("".join(a + b for a, b in path)), root, root == climb(tops)[0]))
            i += 1
    return sorted(out)


def proven(spark, rows, levels=LEVELS):
    df = spark.createDataFrame(rows, "id bigint, tree string, value string")
    values = {c: F.col(c) for c in df.columns}
    claim = values | {"value": F.when(F.col("id") % 5 == 0, "changed").otherwise(F.col("value"))}
    return sorted(tuple(r) for r in prove_rows(df, "id", "tree", row_digest(values), row_digest(claim), levels).collect())


def test_proofs_equal_whole_trees(spark):
    rows = [(i, ["", "de", "é", None, "zh"][min(i % 11, 4)], f"text {i}" * (i % 3)) for i in range(150)]
    rows += [(7, None, None), (7, None, None), (7, None, "x"), (500, "alone", "one")]
    assert proven(spark, rows) == expected(rows)
    # Blocks of four nodes, so that trees span several levels of them.
    small = [(i, "a" if i % 3 else f"g{i}", "v") for i in range(40)]
    assert proven(spark, small, 2) == expected(small)


def test_one_row_and_no_rows(spark):
    assert proven(spark, [(1, None, None)]) == expected([(1, None, None)])
    assert proven(spark, []) == []
