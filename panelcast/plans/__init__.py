"""End-to-end pipelines, and one job per named query taking ``(spark, root)``.

``root`` is the folder of the table store (see ``panelcast.sources.tables``).
"""
