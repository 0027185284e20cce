"""aforo: river-gauge discharge analytics on Apache Spark.

Raw gauge feeds (an agency export, raw and fielded daily files, raw monthly
files) are landed as text, parsed and quality-checked, averaged by month,
gap-filled from each gauge's long-run monthly means and published as
standardized monthly anomalies through bronze, silver and gold layers.

Subpackages:

* ``aforo.sources``   -- reading the landed tables, landing text, storage layout
* ``aforo.functions`` -- column expressions: field splitting, number and date parsing
* ``aforo.operators`` -- DataFrame -> DataFrame building blocks (means, z-scores, fills, merges)
* ``aforo.plans``     -- jobs over a folder of landed tables, one per report or layer build
* ``aforo.streaming`` -- Structured Streaming and incremental jobs over landing files
"""

__version__ = "0.1.0"
