"""Jobs and layer pipelines that tie operators to sources and the lake."""
