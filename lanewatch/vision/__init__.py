"""Computer vision routines that run within a task, on one batch of images or one block of detections."""
