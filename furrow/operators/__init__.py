"""Table operators shared by the jobs: keyed merges, dense ids, ordered id lists."""
