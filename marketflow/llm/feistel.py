"""A keyed permutation of mixed-radix numbers, as an SQL expression."""

import hashlib

from marketflow.llm.corpus import let

ROUNDS = 10


def permute(
    symbols: str, radices: str, secret: str, tweak: str, inverse: bool = False
) -> str:
    """Map an array of at least two integers, each below its radix, to another such array, one to one.

    This is an alternating Feistel network whose halves are the even and the odd positions. A round hashes one half
    with the key by SHA-256, and adds values drawn from that digest to the other half, each modulo its radix. Every
    result is therefore in range at once, without cycle walking. Each `tweak` gives an unrelated permutation.
    """
    key = hashlib.sha256(f"{tweak}\0{secret}".encode()).hexdigest()
    turns, sign = (
        (f"sequence({ROUNDS - 1}, 0)", "-")
        if inverse
        else (f"sequence(0, {ROUNDS - 1})", "+")
    )
    resting = "array_join(filter(state, (symbol, i) -> i % 2 != turn % 2), ',')"
    digest = f"sha2(concat_ws('|', '{key}', STRING(turn), array_join(radices, ','), {resting}), 256)"
    moved = (
        f"INT(pmod(symbol {sign} pmod(xxhash64(digest, i), radices[i]), radices[i]))"
    )
    step = let(
        "digest",
        digest,
        f"transform(state, (symbol, i) -> IF(i % 2 = turn % 2, {moved}, symbol))",
    )
    return let(
        "radices",
        radices,
        f"aggregate({turns}, CAST({symbols} AS ARRAY<INT>), (state, turn) -> {step})",
    )
