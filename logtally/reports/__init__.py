"""Reports on hosts, pages and clients, as functions of ``(spark, data_dir)``.

Reports on stored statistics exclude rows with invalid bucket labels, and reports on logs use valid
rows only. Day boundaries are in UTC.
"""
