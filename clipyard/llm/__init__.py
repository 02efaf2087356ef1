"""Text corpus preprocessing for language model training.

Each module implements one operator as DataFrame functions, followed by the jobs that apply it to a
folder of Parquet tables. The audio jobs do not depend on this subpackage.
"""
