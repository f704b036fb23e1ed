"""Jobs: each reads an extract folder of tables and returns its report as a DataFrame.

Every job takes ``(spark, base_dir)`` plus keyword parameters whose defaults
describe the standard report (June 2024, campaign 13, ...). Jobs that write
tables put them under a fresh folder of the session's shared folder unless an
output location is given.
"""
