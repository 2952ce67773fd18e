"""End-to-end jobs over a data folder.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; jobs that write also take their target locations.
"""
