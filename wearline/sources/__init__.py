"""Read inputs, publish results and maintain stored tables on any Hadoop-compatible file system."""
