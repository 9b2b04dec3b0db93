"""The model DAG and the jobs that use it to build and refresh the warehouse."""
