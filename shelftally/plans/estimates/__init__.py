"""Sketch-based approximations: single pass, fixed memory and documented error bounds."""
