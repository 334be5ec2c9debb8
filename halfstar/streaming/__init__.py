"""Structured Streaming jobs that process files arriving in an input folder.

Each job processes all available files and returns, or runs continuously if given a trigger
``interval`` such as "1 minute". The checkpoint is stored in the output folder, so a rerun resumes
where the job stopped. No job sets a watermark, because backfills can arrive years late and must
count like any other rating.
"""
