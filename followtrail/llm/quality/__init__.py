"""Line-level document quality scoring with a conditional random field (CRF)."""
