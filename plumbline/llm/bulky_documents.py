"""Sample the few oversized documents in a pool, where a cutoff falling inside one would miss the target size by far."""

from collections.abc import Iterable, Iterator, Mapping


def allocate_samples(
    oversized_docs: Mapping[int, int], regular_size: int, targets: Iterable[int]
) -> Iterator[tuple[dict, int]]:
    """Yield the copies per oversized document and the regular-document word cutoff for each of the ascending ``targets``.

    ``oversized_docs`` maps sampling keys to document sizes, and ``regular_size`` is the word count of the rest of the
    pool. Oversized documents are sampled in key order until they reach roughly their proportional share, skipping those
    that don't fit, and regular documents fill the remainder. Each sample includes the previous one, and no document is
    repeated while another has been sampled fewer times.
    """
    pool_size = sum(oversized_docs.values()) + regular_size
    copies, cutoff = dict.fromkeys(oversized_docs, 0), 0
    for target in targets:
        epochs, remainder = divmod(target, pool_size)
        copies = {key: max(count, epochs) for key, count in copies.items()}
        min_cutoff = max(cutoff, epochs * regular_size)
        max_cutoff = (epochs + bool(remainder)) * regular_size
        regular_share = target * regular_size / pool_size
        deficit = target - sum(
            copies[key] * size for key, size in oversized_docs.items()
        )
        candidates = [
            key for key in sorted(oversized_docs) if remainder and copies[key] == epochs
        ]
        for key in candidates:
            if deficit - oversized_docs[key] >= min_cutoff and (
                deficit > max_cutoff
                or deficit - oversized_docs[key] / 2 >= regular_share
            ):
                copies[key] += 1
                deficit -= oversized_docs[key]
        if deficit > max_cutoff:
            # Regular documents can't cover the deficit and nothing else fits. Overshoot if that is closer to the target.
            smallest_key = min(
                (key for key in candidates if copies[key] == epochs),
                key=oversized_docs.get,
            )
            if (
                min_cutoff + oversized_docs[smallest_key] - deficit
                < deficit - max_cutoff
            ):
                copies[smallest_key] += 1
                deficit -= oversized_docs[smallest_key]
        cutoff = min(max(deficit, min_cutoff), max_cutoff)
        yield copies, cutoff
