"""Single-process reference implementation of the Merkle manifest, built level by level."""

import hashlib
from itertools import groupby


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof: its ``(before, after)`` siblings per level."""
    proofs, stride = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // stride, arity)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, stride = [sha256(*group) for group in groups], stride * arity
    return nodes[0], proofs


def build_reference_manifest(rows, arity=3):
    """Yield ``(row, leaf, subroot, root, proof)`` for rows whose first fields are ID and source."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row)))
    rows.sort(key=lambda row: (row[1] is not None, (row[1] or "").encode()))
    source_groups = [
        list(source_rows) for _, source_rows in groupby(rows, lambda row: row[1])
    ]
    trees = [
        build_reference_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in source_groups
    ]
    root, subroot_proofs = (
        build_reference_tree([subroot for subroot, _ in trees], arity)
        if rows
        else (None, [])
    )
    for source_rows, (subroot, proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs
    ):
        for row, proof in zip(source_rows, proofs):
            yield row, leaf_of(row), subroot, root, proof + subroot_proof


def compute_reference_root(digest, proof):
    for before, after in proof:
        digest = sha256(before, digest, after)
    return digest
