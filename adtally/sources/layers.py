"""Size-based compaction policy for tables that grow by appending small layers."""

from collections.abc import Sequence


def count_layers_to_keep(
    layer_sizes: Sequence[int],
    new_layer_size: int,
    max_merge_size: float = float("inf"),
) -> int:
    """Return how many of the oldest layers stay unmerged when ``new_layer_size`` rows are added.

    ``layer_sizes`` is ordered oldest first. A layer is merged with all newer ones unless it is over
    twice their combined size or the result would exceed ``max_merge_size``. The size ratio keeps
    both the layer count and write amplification logarithmic in the table size.
    """
    num_retained = len(layer_sizes)
    while (
        num_retained
        and layer_sizes[num_retained - 1] <= 2 * new_layer_size
        and new_layer_size + layer_sizes[num_retained - 1] <= max_merge_size
    ):
        num_retained -= 1
        new_layer_size += layer_sizes[num_retained]
    return num_retained
