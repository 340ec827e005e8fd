"""meterflow: Spark-native analytics for utility meter readings.

Spreadsheet and CSV exports from building heating substations are decoded,
normalized and loaded into a building / substation / meter model, from which
hourly and daily supply, return, consumption and loss balances, feature
tables for learned models and data-quality reports are produced.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function; nothing is collected to the Spark driver.
"""

__version__ = "0.1.0"
