"""A copy of the log that can be shared: access keys and IP addresses become pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECRET = "(Access: |IP: )([^, ]+)"


def pseudonym(secret: Column, key: str) -> Column:
    """A keyed hash of ``secret``: equal for equal secrets, and not to be guessed without ``key``."""
    return F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), secret), 256)), 256)


def log_pseudonymize(records: DataFrame, key: str) -> DataFrame:
    """The records with every access key and IP address in ``rest`` replaced; ``replaced`` counts them.

    All other text stays as it was. Copies made with the same ``key`` agree in
    their pseudonyms. Keep the key apart from them, or drop it.
    """
    rest = F.col("rest")
    marks, secrets = (F.regexp_extract_all(rest, F.lit(_SECRET), F.lit(group)) for group in (1, 2))
    hidden = F.zip_with(marks, secrets, lambda mark, secret: F.concat(mark, pseudonym(secret, key)))
    text = F.array_join(F.zip_with(F.split(rest, _SECRET, -1), hidden, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    replaced = F.coalesce(F.size(secrets), F.lit(0))
    return records.withColumns({"rest": F.when(replaced > 0, text).otherwise(rest),
                                "replaced": F.when(rest.isNull(), F.lit(0)).otherwise(replaced)})
