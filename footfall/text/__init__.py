"""Line and word analysis for plain text."""
