"""One job per report: each takes (spark, tables_dir), loads the tables it
needs from ``tables_dir`` and returns the report as a DataFrame. Jobs whose
report is a stored table write it first and return what was stored.
"""
