"""Models trained on the logs. Each module trains, saves, reloads and scores one model.

Each run writes a new version to its model directory; ``files.latest_version`` finds the latest.
"""
