"""Jobs as DataFrame functions over a bundle of tracking tables."""
