"""Word tokenization used by every word-frequency job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: any run of the 32 ASCII punctuation symbols or ASCII white space
# (space, tab, LF, VT, FF, CR). Java regex classes without the Unicode flag, so
# non-ASCII punctuation and no-break spaces stay inside words.
WORD_BREAK = r"[\p{Punct}\s]+"


def words(text: Column) -> Column:
    """Array of the lower-cased words of ``text``, in order, with empty pieces removed.

    Lower-casing uses Spark's full Unicode case mapping. A NULL line gives NULL,
    which ``explode`` turns into no rows.
    """
    return F.array_remove(F.split(F.lower(text), WORD_BREAK), F.lit(""))
