"""bondflow: Korean corporate bond issues to published deal records, as Spark jobs.

The package turns register pages, prospectus filings and a company directory into
issue rows, groups tranches into deals, resolves names, reconciles underwriting
amounts, builds nested deal documents, publishes them resumably and audits and
repairs what was published. Every operator is a function from DataFrames to a
DataFrame; `bondflow.jobs` wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
