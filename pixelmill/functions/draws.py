"""Reproducible random numbers.

Each value is a hash of the seed, the epoch, the row's ``image_id`` and a salt. Unlike ``rand()``
it does not depend on partitioning or row order, so a retried task produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BITS = 60


def uniform_sql(seed: int, epoch: int, salt: str) -> str:
    """Return SQL for a uniform value in [0, 1), for building larger expressions in one step."""
    # As strings, seed and epoch stay out of the generated code, which is then compiled only once.
    text_sql = f"concat_ws(':', '{seed:d}:{epoch:d}', image_id, {salt!r})"
    return f"({_hash_prefix_sql(text_sql, 32)} / {2**32}D)"


def is_drawn(fraction: float, seed: int, salt: str) -> Column:
    """Return true for a random fraction of the images; the sample is the same in every epoch."""
    return F.expr(uniform_sql(seed, 0, salt)) < fraction


def shuffle_key(seed: int, epoch: int | str) -> Column:
    """Return the image's ``random_key`` for an epoch, given as a number or a column name."""
    epoch_sql = f"`{epoch}`" if isinstance(epoch, str) else f"'{epoch:d}'"
    return random_key(f"concat_ws(':', '{seed:d}', {epoch_sql}, image_id, 'shuffle')")


def random_key(text_sql: str) -> Column:
    """Hash a SQL string expression to an integer sort key, uniform in [0, 2 ** KEY_BITS)."""
    # A non-nullable key avoids the null filter that joins add, which would recompute the hash.
    return F.expr(f"coalesce({_hash_prefix_sql(text_sql, KEY_BITS)}, 0)")


def _hash_prefix_sql(text_sql, bits):
    return f"bigint(conv(left(md5({text_sql}), {bits // 4}), 16, 10))"
