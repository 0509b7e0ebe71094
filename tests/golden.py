"""Small hand-made trace logs in the original comma-separated format, with answers.

Every row is made up for the tests. Line order matters: it is the arrival order
that breaks timestamp ties.
"""

MACHINE_EVENTS = """\
0,1,0,pA,0.5,0.25
0,2,0,pA,0.25,0.25
0,3,0,pB,,
0,4,0,pB,1,
0,5,0,,0.5,0.5
100,1,1,pA,0.5,0.25
150,1,0,pA,0.5,0.25
200,3,2,pB,0.5,0.5
300,2,2,pA,1,0.25
400,1,2,pA,1,0.25
500,2,1,pA,1,0.25
560,2,1,pA,1,0.25
600,2,0,pA,1,0.25
700,3,1,pB,0.5,0.5
"""

JOB_EVENTS = """\
0,,10,0,u1,0,j10,l10
0,,20,0,u2,1,j20,l20
0,,30,0,u3,2,j30,l30
0,,40,0,u4,3,j40,l40
5,,10,1,u1,0,j10,l10
"""

TASK_EVENTS = """\
0,,10,0,,0,u1,0,1,0.1,0.1,0.5,0
10,,10,0,1,1,u1,0,1,0.1,0.1,0.5,0
10,,10,1,2,1,u1,0,1,0.1,0.1,0.25,0
10,,20,0,1,1,u2,1,2,0.1,0.1,0,0
10,,20,1,2,1,u2,1,2,0.1,0.1,,0
10,,30,0,3,1,u3,2,9,0.1,0.1,0.5,0
10,,30,1,3,1,u3,2,9,0.1,0.1,0.5,0
20,,10,0,1,2,u1,0,1,0.1,0.1,0.25,0
20,,10,0,,0,u1,0,1,0.1,0.1,0.5,0
30,,10,0,2,1,u1,0,1,0.1,0.1,0.5,0
30,,10,1,2,3,u1,0,1,0.1,0.1,0.25,0
30,,20,0,1,8,u2,1,2,0.1,0.1,0,0
40,,10,0,2,2,u1,0,1,0.1,0.1,0.5,0
40,,20,0,1,4,u2,1,2,0.1,0.1,0,0
40,,20,1,2,2,u2,2,2,0.1,0.1,,0
50,,10,0,3,1,u1,0,1,0.1,0.1,0.125,0
50,,30,0,3,4,u3,2,9,0.1,0.1,0.5,0
50,,30,1,3,5,u3,2,9,0.1,0.1,0.5,0
60,,10,0,3,4,u1,0,1,0.1,0.1,0.125,0
60,,40,0,,0,u4,3,9,0.1,0.1,0.5,0
70,,40,0,,5,u4,3,9,0.1,0.1,0.5,0
80,,30,2,3,1,u3,2,9,0.1,0.1,0.5,0
80,,30,2,3,6,u3,2,9,0.1,0.1,0.5,0
"""

TASK_USAGE = """\
0,30,10,0,1,0.1,0.1,0.1,0,0,0.1,0,0.0625,0.2,0,,,0,0,0.1
0,30,20,0,1,0.1,0.1,0.1,0,0,0.1,0,0.25,0.2,0,,,0,0,0.1
0,30,20,1,2,0.1,0.1,0.1,0,0,0.1,0,0.25,0.2,0,,,0,0,0.1
0,30,99,0,4,0.1,0.1,0.1,0,0,0.1,0,0.5,0.2,0,,,0,0,0.1
30,60,10,0,2,0.1,0.1,0.1,0,0,0.1,0,0.1875,0.2,0,,,0,0,0.1
"""

LOGS = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
}

# Expected answers, worked out by hand from the rows above.
CPU_CAPACITY = [(0.25, 1), (0.5, 2), (1.0, 1)]
DOWNTIME = (1550, 150, 100.0 * 150 / 1700)
CLASS_COUNTS = [(0, 12), (1, 5), (2, 8), (3, 3)]
EVICTION = [(0, 2, 1, 2 / 3), (1, 1, 1, 0.5), (2, 0, 3, 0.0), (3, 0, 0, 0.0)]
DISK_RATIO = [(2, 1, 0.375), (4, 2, 0.75)]
