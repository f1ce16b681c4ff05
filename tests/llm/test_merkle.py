"""Merkle manifests against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from millrace.llm.merkle import manifest, proof_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def levels(nodes, width):
    """A tree from its leaves up to its top."""
    built = [nodes]
    while len(built[-1]) > 1:
        built.append([digest(*built[-1][i : i + width]) for i in range(0, len(built[-1]), width)])
    return built


def way(tree, i, width):
    """The digests before and after a leaf and each of its ancestors."""
    steps = []
    for level in tree[:-1]:
        run = level[i // width * width :][:width]
        steps.append(("".join(run[: i % width]), "".join(run[i % width + 1 :])))
        i //= width
    return steps


def expected(rows, width, changed):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((row for row in rows if row[1] == source), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees.append((own, levels([leaf(row) for row in own], width)))
    upper = levels([tree[-1][0] for _, tree in trees], width)
    result = []
    for s, (own, tree) in enumerate(trees):
        for i, row in enumerate(own):
            steps = way(tree, i, width) + way(upper, s, width)
            now = leaf((*row[:4], changed(row[4])))
            for before, after in steps:
                now = digest(before, now, after)
            proof = "".join(before + after for before, after in steps)
            result.append((row[0], leaf(row), tree[-1][0], upper[-1][0], proof, now, now == upper[-1][0]))
    return sorted(result, key=str)


def found(documents, width, text):
    rows = manifest(documents, text, width).withColumn("way", proof_text(F.col("way"))).collect()
    return sorted((tuple(row) for row in rows), key=str)


@pytest.mark.parametrize("width", [2, 16])
def test_proofs_equal_plain_trees(spark, width):
    rows = [(i, f"s{i % 7}" if i % 3 else "hot", None if i % 4 else "en", i, f"Text é {i}" if i % 5 else f"plain {i}") for i in range(300)]
    rows += [(1000, None, None, None, None), (1001, "ß", "", 0, ""), (1001, "ß", "", 0, "other"), (1002, "alone", "de", 1, "A")]
    rows += [(2000, "hot", "en", 1, "Copied row")] * 40 + [(None, "hot", "en", 1, "no id")]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("other")).withColumn("digest", F.lit(1)).repartition(6)
    assert found(documents, width, F.lower("text")) == expected(rows, width, lambda text: text and text.lower())


def test_single_document_is_its_own_root(spark):
    row = (5, "a", "en", 1, "x")
    [only] = manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf(row) and only.verified and only.way == []


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
