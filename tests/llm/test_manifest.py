import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adpulse.llm.manifest import Manifest, document_proofs, folded


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root and each leaf's siblings, level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(places):
            first = k - k % 8
            proofs[leaf].append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + 8])))
            places[leaf] = k // 8
        nodes = [_hash(nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _forest(trees):
    """Root, and subroot and siblings of every leaf, of ``{name: leaves in order}``."""
    names = sorted(trees, key=str.encode)
    own = {name: _tree(trees[name]) for name in names}
    root, above = _tree([own[name][0] for name in names])
    proofs = {
        (name, k): (own[name][0], steps + above[place])
        for place, name in enumerate(names)
        for k, steps in enumerate(own[name][1])
    }
    return root, proofs


@pytest.mark.parametrize("sizes", [[1], [9, 1, 513], [1, 2, 8, 64, 65, 512], [5000] + [1] * 600])
def test_proofs_match_whole_trees(spark, scratch, sizes):
    trees = {f"t{k}": [_hash([str(k), str(i)]) for i in range(n)] for k, n in enumerate(sizes)}
    rows = [(name, i, leaf, "kept") for name, leaves in trees.items() for i, leaf in enumerate(leaves)]
    table = spark.createDataFrame(rows, "tree string, place long, digest string, size_of_shoe string").repartition(5)
    manifest = Manifest.write(table, ["place"], f"{scratch}/manifest")
    root, expected = _forest(trees)
    assert manifest.root() == root
    proofs = manifest.proofs()
    assert {(r["tree"], r["place"]): (r["subroot"], [tuple(s) for s in r["proof"]]) for r in proofs.collect()} == expected
    assert proofs.where(folded(F.col("digest"), F.col("proof")) != root).isEmpty()
    assert proofs.where("size_of_shoe = 'kept'").count() == len(rows)


def test_no_rows(spark, scratch):
    manifest = Manifest.write(spark.createDataFrame([], "tree string, place long, digest string"), ["place"], f"{scratch}/none")
    assert manifest.root() is None and manifest.proofs().count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_only_changed_documents_are_refused(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def leaf(doc, text):
        values = [doc["doc_id"], doc["source"], doc["lang"], doc["n_chars"], text]
        return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)

    docs = [r.asDict() for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    trees = {}
    for doc in docs:
        tree = "" if doc["lang"] is None else "=" + doc["lang"]
        key = (doc["doc_id"] is not None, doc["doc_id"], leaf(doc, doc["text"]))
        trees.setdefault(tree, []).append((key, doc))
    ordered = {tree: sorted(rows, key=lambda x: x[0]) for tree, rows in trees.items()}
    root, proofs = _forest({tree: [key[2] for key, _ in rows] for tree, rows in ordered.items()})
    expected = []
    for tree, rows in ordered.items():
        for k, ((_, _, own), doc) in enumerate(rows):
            subroot, steps = proofs[tree, k]
            shown = doc["text"]
            if shown is not None and doc["doc_id"] is not None and zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 0:
                shown = "".join(c.lower() if c.isascii() else c for c in shown)
            digest = leaf(doc, shown)
            for before, after in steps:
                digest = _hash([before, digest, after])
            siblings = _hash(before + after for before, after in steps)
            expected.append((doc["doc_id"], own, subroot, root, siblings, digest, digest == root))
    assert sorted(map(tuple, document_proofs(spark, data_dir).collect()), key=str) == sorted(expected, key=str)
