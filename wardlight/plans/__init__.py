"""Named analytical queries over the warehouse.

Each takes a SparkSession and a warehouse directory, and returns a DataFrame. Unless documented
otherwise, undated and duplicate visits are included, string comparisons are exact, sums and means
ignore nulls, and visits with a null or unknown foreign key form a single null group.
"""
