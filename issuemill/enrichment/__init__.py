"""Issue severity classification with pluggable classifiers, and the enrichment log that stores their verdicts."""
