"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib
from collections import defaultdict


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(digests, arity):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, positions = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        groups = [digests[i : i + arity] for i in range(0, len(digests), arity)]
        for proof, position in zip(proofs, positions):
            proof.append(
                "".join(
                    "*" if i == position % arity else digest
                    for i, digest in enumerate(groups[position // arity])
                )
            )
        digests, positions = [sha256_hex(*group) for group in groups], [
            position // arity for position in positions
        ]
    return digests[0], proofs


def compute_root_from_proof(leaf, proof):
    for step in proof:
        leaf = sha256_hex(step.replace("*", leaf))
    return leaf


def reference_manifest(rows, arity=3):
    """Build the expected manifest for ``(doc_id, source, lang, n_chars, text)`` rows.

    Return the Merkle root and a list of ``(doc_id, source, leaf, subroot, proof)`` entries.
    """
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row[1] is not None,
            row[1],
            row[0] is not None,
            row[0],
            leaf_of(row),
        ),
    ):
        rows_by_source[row[1]].append(row)
    subtrees = [
        build_merkle_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in rows_by_source.values()
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return root, [
        (*row[:2], leaf_of(row), subroot, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source.values(), subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]
