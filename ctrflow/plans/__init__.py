"""Named query plans over a folder of topic tables."""
