"""DataFrame-to-DataFrame operators; batch and streaming frames share them where Spark allows."""
