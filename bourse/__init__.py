"""bourse: daily price screening and per-ticker series analytics on Spark.

Everything is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function, so plans compose with ``df.transform`` and Catalyst optimises the
whole job. Sub-packages:

* ``sources``   -- scans of landed price lines and asset-metadata files
* ``functions`` -- column expressions: parsing, time zones, maths, text
* ``operators`` -- cleaning, series windows, indicators, features, screens
* ``plans``     -- composed jobs: the screen, per-run screens, reports
* ``streaming`` -- incremental versions of ingestion, features and ranking
"""

from bourse.config import ScreenParams

__all__ = ["ScreenParams"]
